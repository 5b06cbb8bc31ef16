"""Distributor hierarchy traversal, where ``parent_id`` references the distributor's parent.

An ancestor chain may have any depth, end at an unknown parent, or lead into a cycle. Traversal uses pointer
doubling: each iteration doubles the jump distance, so a chain of depth d takes about log2(d) joins and no
intermediate table holds more than one row per distributor.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallybook.columns import BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import Period
from tallybook.operators.postings import dated_postings
from tallybook.skew import look_up
from tallybook.storage.scratch import materialize

ROOTED = "rooted"
BROKEN = "broken"
LOOP = "loop"


@dataclass(frozen=True)
class _Step:
    """Traversal state of every distributor after one pointer-doubling iteration.

    ``ancestor`` is ``depth`` levels up. ``status`` is null until the root is reached. ``lowest`` is the minimum
    ancestor id visited so far; for a distributor in a cycle, it converges to the id of that cycle.
    """

    positions: DataFrame
    climbing_count: int

    @classmethod
    def store(cls, positions: DataFrame) -> "_Step":
        observation = Observation()
        materialized = materialize(
            positions.observe(observation, count_if(isnull("status")).alias("climbing"))
        )
        return cls(materialized, observation.get["climbing"])

    @property
    def climbing(self) -> DataFrame:
        return self.positions.filter(isnull("status"))

    @cached_property
    def loop_progress(self) -> tuple:
        """Two convergence metrics that decrease until every jump lands in a cycle and every cycle has its final id."""
        return self.climbing.agg(
            count_distinct("ancestor"), F.sum(col("lowest").cast("decimal(38,0)"))
        ).first()

    def doubled(self) -> "_Step":
        ancestors = self.positions.select(
            col(DISTRIBUTOR).alias("ancestor"), struct("*").alias("there")
        )
        # The join key becomes increasingly skewed as distributors converge on the same few ancestors.
        advanced = look_up(self.climbing, ancestors, ["ancestor"]).select(
            DISTRIBUTOR,
            "there.ancestor",
            (col("depth") + col("there.depth")).alias("depth"),
            "there.status",
            least("lowest", "there.lowest").alias("lowest"),
        )
        return _Step.store(
            self.positions.filter(isnotnull("status")).unionByName(advanced)
        )


def _traverse_ancestors(
    distributors: DataFrame, name_loops: bool = False
) -> list[_Step]:
    """Return all traversal steps. Step k jumps 2**k levels; rows unresolved in the last step lead into a cycle."""
    parent = col("parent_id")
    has_parent = isnotnull("_listed")
    known_ids = distributors.select(
        col(DISTRIBUTOR).alias("parent_id"), lit(True).alias("_listed")
    )
    initial_positions = look_up(distributors, known_ids, ["parent_id"], "left").select(
        DISTRIBUTOR,
        when(has_parent, parent).otherwise(col(DISTRIBUTOR)).alias("ancestor"),
        has_parent.cast("long").alias("depth"),
        when(parent.isNull(), ROOTED).when(~has_parent, BROKEN).alias("status"),
        parent.alias("lowest"),
    )
    steps = [_Step.store(initial_positions)]
    while steps[-1].climbing_count:
        previous = steps[-1]
        steps.append(current := previous.doubled())
        # An unfinished acyclic chain resolves at least one row per step, so no progress means only cycles remain.
        if current.climbing_count == previous.climbing_count:
            if not name_loops or current.loop_progress == previous.loop_progress:
                break
    return steps


def find_root_ancestors(distributors: DataFrame) -> DataFrame:
    """Return each distributor's root ancestor (``top_id``) and its ``depth`` below that root.

    ``status`` is ``rooted`` if the root has no parent and ``broken`` if its parent is unknown. It is ``loop``,
    with null ``top_id`` and ``depth``, if the chain leads into a cycle.
    """
    has_root = isnotnull("status")
    return _traverse_ancestors(distributors)[-1].positions.select(
        DISTRIBUTOR,
        coalesce("status", lit(LOOP)).alias("status"),
        when(has_root, col("ancestor")).alias("top_id"),
        when(has_root, col("depth")).cast("int").alias("depth"),
    )


def rollup_group_totals(
    ledger: DataFrame, distributors: DataFrame, period: Period
) -> DataFrame:
    """Compute ``own_total`` and ``group_total`` for ``period`` per distributor, country and balance type.

    A group is a distributor and all its descendants, each counted once; ``active_members`` counts those with
    postings. Totals are propagated along the pointer-doubling jumps and aggregated after each one, which avoids
    building the transitive closure.
    """
    steps = _traverse_ancestors(distributors, name_loops=True)
    unresolved = steps[-1].climbing
    # After convergence, the jump targets of the unresolved rows are exactly the cycle members.
    cycle_members = unresolved.join(
        unresolved.select(col("ancestor").alias(DISTRIBUTOR)).distinct(), DISTRIBUTOR
    )
    cycle_members = materialize(
        cycle_members.select(DISTRIBUTOR, col("lowest").alias("loop"))
    )

    dimensions = (COUNTRY, BALANCE_TYPE)
    agg_exprs = [F.sum(name).alias(name) for name in ("group_total", "active_members")]
    own_totals = materialize(
        dated_postings(ledger, period.first_month, period.last_month)
        .groupBy(DISTRIBUTOR, *dimensions)
        .agg(sum_or_zero("amount").alias("own_total"))
        .join(distributors, DISTRIBUTOR, "left_semi")
    )
    members = own_totals.withColumnRenamed("own_total", "group_total").withColumn(
        "active_members", lit(1).cast("long")
    )

    # Before step k, a row covers members fewer than 2**k levels below it; the step doubles that distance.
    # A row with no ancestor 2**k levels up has none further up either, so it skips to the final aggregation.
    pending, completed = members, []
    for k, step in enumerate(steps[:-1]):
        jumps = step.positions.filter(col("depth") == 2**k).select(
            DISTRIBUTOR, "ancestor"
        )
        joined = materialize(pending.join(jumps, DISTRIBUTOR, "left"))
        completed.append(joined.filter(isnull("ancestor")).drop("ancestor"))
        pending = (
            joined.filter(isnotnull("ancestor"))
            .withColumn(DISTRIBUTOR, explode(array(DISTRIBUTOR, "ancestor")))
            .groupBy(DISTRIBUTOR, *dimensions)
            .agg(*agg_exprs)
        )
    subtree_totals = reduce(DataFrame.unionByName, completed, pending)

    # Jumps within a cycle double-count, so its members share one total over all distributors that lead into it.
    cycle_ids = look_up(
        unresolved, cycle_members.toDF("ancestor", "loop"), ["ancestor"]
    ).select(DISTRIBUTOR, "loop")
    cycle_totals = (
        members.join(cycle_ids, DISTRIBUTOR)
        .groupBy("loop", *dimensions)
        .agg(*agg_exprs)
        .join(cycle_members, "loop")
    )
    group_totals = subtree_totals.join(
        cycle_members, DISTRIBUTOR, "left_anti"
    ).unionByName(cycle_totals.drop("loop"))
    return (
        group_totals.unionByName(own_totals, allowMissingColumns=True)
        .groupBy(DISTRIBUTOR, *dimensions)
        .agg(sum_or_zero("own_total").alias("own_total"), *agg_exprs)
    )
