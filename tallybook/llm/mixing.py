"""Mix sources to target weights by upsampling and downsampling documents.

A source's target determines the expected number of copies of each of its documents. The integer part is always taken,
and the fractional part is resolved by pivotal rounding (Deville and Tillé, 1998): two documents randomly exchange
inclusion probability until one reaches 0 or 1. Each step preserves both expectations and the pair's expected word
count, so unlike independent Bernoulli sampling it cannot drift from the target. Rounding runs within the nodes of a
tree, each of which passes one undecided document to its parent.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tallybook.llm.corpus import (
    ROW_KEYS,
    join_row_results,
    row_key_columns,
    flatten_doc,
)
from tallybook.llm.words import find_run_starts, splitmix64, make_text_udf
from tallybook.operators.running import with_running_sums
from tallybook.session import task_count
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize, materialize_result

# Fixed-point scale. Size-weighted probabilities are stored as integers, so exchanging them has no rounding error.
_UNITS_PER_WORD = 1 << 20

# Approximate number of rows passed to Python per group. A group spans many tree nodes.
_ROWS_PER_GROUP = 50_000

# Approximate maximum number of rows per leaf. Leaves are small so that they can be distributed evenly across tasks.
_LEAF_ROWS = 64

Weights = Sequence[float] | Mapping[str | None, float]


def plan_mix(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Return the number of ``copies`` to sample per row, with its ``size`` in words, ``source_size`` and ``target``.

    ``budget`` times the total word count is allocated to the sources by ``weights``: either a mapping, where missing
    sources have weight 0, or a sequence that is cycled over the sources in code point order. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight. Each source
    ends up within half a document of its target.

    The plan has one row per input row, with ``ROW_KEYS`` and ``source``; other columns are ignored. Null is a separate
    source and sorts last. Null or empty texts have size 0 and are never sampled, and long texts are never split.
    Duplicate rows are rounded individually. Empty input gives an empty plan. Ties in size are broken by hash, so the
    same rows and ``seed`` give the same plan regardless of partitioning. Each tree node has up to about ``fan_in``
    rows.
    """
    if fan_in < 2:
        raise ValueError("a tree needs a fan-in of at least 2")
    count_words = make_text_udf(lambda words: pa.array(words.counts), "long")

    def build_plan() -> DataFrame:
        doc_sizes = materialize(
            docs.select(
                *row_key_columns("source"), "source", count_words("text").alias("size")
            )
        )
        sources = _compute_source_targets(doc_sizes, weights, budget, max_copies)
        total_docs, max_source_docs = sources.agg(
            F.sum("documents"), F.max("documents")
        ).first()
        expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
        is_hot = is_hot_key(sources, ["source"], weight="documents")
        rows = look_up(doc_sizes, sources, ["source"], busy=is_hot).withColumns(
            {
                "whole": floor(expected_copies),
                "chance": F.round(
                    (expected_copies - floor(expected_copies))
                    * col("size")
                    * _UNITS_PER_WORD
                ).cast("long"),
                "draw": xxhash64(*ROW_KEYS, lit(seed)),
            }
        )
        rounded = _round_probabilities_in_tree(
            rows, total_docs or 0, max_source_docs or 0, fan_in
        )
        copies = col("whole") + (
            2 * col("chance") >= col("size") * _UNITS_PER_WORD
        ).cast("long")
        return rounded.select(
            *ROW_KEYS,
            "source",
            "size",
            "source_size",
            "target",
            when(col("size") > 0, copies).otherwise(0).alias("copies"),
        )

    return materialize_result(build_plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, as many times as ``plan`` from ``plan_mix`` specifies."""
    copies_by_key = plan.groupBy(*ROW_KEYS).agg(
        F.sum("copies").alias("copies"), count("*").alias("twins")
    )
    # Rows with identical keys split their combined planned copies evenly.
    duplicate_number = row_number().over(Window.partitionBy(*ROW_KEYS).orderBy(lit(0)))
    return flatten_doc(
        join_row_results(docs, copies_by_key, "source")
        .withColumn("twin", duplicate_number)
        .select(
            "doc",
            explode(
                array_repeat(lit(0), expr("int((copies + twins - twin) div twins)"))
            ),
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its ``target``. The source count is unbounded, so only aggregates are collected."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
    )
    running_sums = {"source_rank": lit(1), "documents_so_far": col("documents")}
    ranked = with_running_sums(totals, [], [asc_nulls_last("source")], running_sums)
    sources = materialize(ranked.withColumn("weight", _source_weight(weights)))

    word_cap = col("source_size").cast("double") * max_copies
    # Water-filling: each source that reaches its cap raises the words per unit of weight for the remaining sources.
    words_per_weight = 0.0
    while True:
        is_capped = (word_cap <= col("weight") * words_per_weight) & (col("weight") > 0)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(word_cap, col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    return lit([float(weight) for weight in weights])[
        ((col("source_rank") - 1) % len(weights)).cast("int")
    ]


def _round_probabilities_in_tree(
    rows: DataFrame, total: int, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Round each row's ``chance`` to 0 or the row's full size, leaving at most one undecided row per source.

    A source's leaf count is proportional to its document count. Leaves are numbered globally across sources and
    assigned to tasks round-robin.
    """
    num_tasks = task_count(rows.sparkSession)
    rows_per_leaf = min(fan_in, _LEAF_ROWS)
    num_groups = num_tasks * (total // (num_tasks * _ROWS_PER_GROUP) + 1)
    num_nodes = max(1, -(-max_source_docs // rows_per_leaf))
    leaf_cols = {
        "node": pmod("draw", ceil(col("documents") / rows_per_leaf)),
        "last_leaf": expr(f"documents_so_far div {rows_per_leaf}") + col("source_rank"),
    }
    rows = rows.withColumns(leaf_cols).drop("documents", "documents_so_far")
    is_undecided = col("chance").between(1, col("size") * _UNITS_PER_WORD - 1)
    decided_dfs = []
    while True:
        grouped = rows.withColumn(
            "group", pmod(col("last_leaf") - col("node"), lit(num_groups)).cast("int")
        )
        rounded = (
            grouped.repartitionById(num_tasks, "group")
            .groupBy("group")
            .applyInArrow(_round_within_nodes, grouped.schema)
        )
        if num_nodes == 1:
            return reduce(DataFrame.unionByName, decided_dfs, rounded)
        rounded = materialize(rounded)
        decided_dfs.append(rounded.filter(~is_undecided))
        num_nodes = -(-num_nodes // fan_in)
        rows = rounded.filter(is_undecided).withColumns(
            {"node": expr(f"node div {fan_in}"), "draw": xxhash64("draw")}
        )


def _round_within_nodes(rows: pa.Table) -> pa.Table:
    # Process long documents first, so the last undecided one, the only source of rounding error, tends to be short.
    rows = rows.sort_by(
        [
            (name, "descending")
            for name in ("source_rank", "node", "size", "draw", "chance")
        ]
    )
    amounts = rows["chance"].to_pylist()
    capacities = (rows["size"].to_numpy() * _UNITS_PER_WORD).tolist()
    uniform_draws = (
        splitmix64(rows["draw"].to_numpy().view(np.uint64)) / 2.0**64
    ).tolist()
    node_offsets = [
        *find_run_starts(
            rows["source_rank"].to_numpy(), rows["node"].to_numpy()
        ).tolist(),
        rows.num_rows,
    ]
    for start, end in zip(node_offsets, node_offsets[1:]):
        amounts[start:end] = pivotal_round(
            amounts[start:end], capacities[start:end], uniform_draws[start:end]
        )
    return rows.set_column(
        rows.schema.get_field_index("chance"), "chance", pa.array(amounts, pa.int64())
    )


def pivotal_round(
    amounts: Sequence[int], capacities: Sequence[int], uniform_draws: Sequence[float]
) -> list[int]:
    """Round all but at most one of ``amounts`` to 0 or capacity, preserving their sum and each expected value."""
    amounts = list(amounts)
    pivot = None
    for i, draw in enumerate(uniform_draws):
        if not 0 < amounts[i] < capacities[i]:
            continue
        if pivot is not None:
            gain = min(capacities[pivot] - amounts[pivot], amounts[i])
            loss = min(amounts[pivot], capacities[i] - amounts[i])
            delta = gain if draw * (gain + loss) < loss else -loss
            amounts[pivot] += delta
            amounts[i] -= delta
        if pivot is None or not 0 < amounts[pivot] < capacities[pivot]:
            pivot = i if 0 < amounts[i] < capacities[i] else None
    return amounts
