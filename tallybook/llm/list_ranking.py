"""Distributed prefix sums over linked lists.

Items that are likely to be adjacent are co-located in blocks, and each block contracts its runs of consecutive items.
The runs are then ranked by pointer jumping (Wyllie, 1979): in every round, each run adds its predecessor's partial sums
and then points twice as far back. A list of ``n`` runs takes ``log2(n)`` rounds.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from tallybook.functions.money import coalesce_zero
from tallybook.storage.scratch import materialize, materialize_result

BLOCK_ITEMS = 10_000


def compute_prefix_sums(
    items: DataFrame,
    weight_cols: Sequence[str],
    locality_cols: Sequence[str],
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each item's ``id`` and the inclusive prefix sums of the integer ``weight_cols`` along its list.

    ``previous`` is the predecessor's ``id``, or null at the head of a list. A weight of 1 gives the rank. Sorting by
    ``locality_cols`` should keep most adjacent items together; this saves rounds but does not affect the result.

    Raises ``ValueError`` if the links form a cycle.
    """

    def contract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_local_prefix_sums(batch.slice(start, block_size))
                for start in range(0, len(batch), block_size)
            )

    input_cols = [col(name).cast("long") for name in ("id", "previous", *weight_cols)]
    blocks = (
        items.repartitionByRange(*locality_cols)
        .sortWithinPartitions(*locality_cols)
        .select(*input_cols)
    )
    schema = ", ".join(
        [*(f"{name} long" for name in blocks.columns), "ends_run boolean"]
    )
    contracted = materialize(blocks.mapInArrow(contract_runs, schema))
    runs = materialize_result(
        lambda: _run_pointer_jumping(
            contracted.filter("ends_run").drop("ends_run"), weight_cols
        )
    )
    return _add_predecessor_sums(contracted.drop("ends_run"), runs, weight_cols).drop(
        "previous"
    )


def _run_pointer_jumping(runs: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    pending_count = None
    while pending_count != 0:
        observation = Observation()
        runs = materialize(
            _add_predecessor_sums(runs, runs, weight_cols).observe(
                observation, count("previous").alias("runs")
            )
        )
        previous_count = pending_count
        pending_count = observation.get.get("runs", 0)
        if pending_count == previous_count:
            raise ValueError("the links form a circle")
    return runs


def _add_predecessor_sums(
    items: DataFrame, targets: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Add the sums of each item's predecessor in ``targets``, and advance the item's pointer to that predecessor's."""
    predecessors = targets.select(
        col("id").alias("previous"), struct("previous", *weight_cols).alias("behind")
    )
    sums = (
        (col(name) + coalesce_zero(col("behind")[name])).alias(name)
        for name in weight_cols
    )
    joined = items.filter(isnotnull("previous")).join(predecessors, "previous", "left")
    return items.filter(isnull("previous")).unionByName(
        joined.select("id", "behind.previous", *sums)
    )


def _compute_local_prefix_sums(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute prefix sums within each run of a block, and point each item at the predecessor of its run."""
    predecessors = (
        pc.index_in(block["previous"], block["id"], skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    ends_run = np.ones(len(block), bool)
    ends_run[predecessors[predecessors >= 0]] = False
    run_heads = np.arange(len(block))
    sums = np.array([weights.fill_null(0).to_numpy() for weights in block.columns[2:]])
    for _ in range(len(block).bit_length()):
        linked = np.flatnonzero(predecessors >= 0)
        targets = predecessors[linked]
        sums[:, linked] += sums[:, targets]
        run_heads[linked], predecessors[linked] = (
            run_heads[targets],
            predecessors[targets],
        )
    if (predecessors >= 0).any():
        raise ValueError("the links form a circle")
    columns = [block["id"], block["previous"].take(run_heads), *sums, ends_run]
    return pa.record_batch(columns, [*block.schema.names, "ends_run"])
