"""Distributed running sums for groups of any size.

A standard window function sorts each group in a single task. That is fine for an account's days or months, which
are bounded by the calendar, but does not scale to its postings or to all lines of a report.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from tallybook.frames import join_on_keys
from tallybook.functions.money import coalesce_zero
from tallybook.storage.scratch import materialize

SLICE_COLUMN = "_slice"


def slice_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into slices of roughly equal size, with their ids in ``SLICE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to give all readers and retried tasks the same slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a running sum for each entry of ``sum_exprs``, grouped by ``keys`` and including the current row.

    Nulls count as zero. Rows that tie on ``order_by`` go to the same task, so aggregate duplicates first. The
    tie-breakers in ``ties`` may be large values such as long strings, since they are not sampled to the driver.
    """
    sliced = slice_by_range(df.withColumns(dict(sum_exprs)), [*keys, *order_by])
    return accumulate_slices(sliced, keys, [*order_by, *ties], list(sum_exprs)).drop(
        SLICE_COLUMN
    )


def accumulate_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Replace ``sum_cols`` with their running sums in a DataFrame already partitioned by :func:`slice_by_range`.

    The slices are preserved, so running sums derived from these results need no second global sort.
    """
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            SLICE_COLUMN,
            count("*").over(preceding_slices).alias("_earlier"),
            *(
                F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
                for name in sum_cols
            ),
        )
        .filter(col("_earlier") > 0)
        .drop("_earlier")
    )

    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = sliced.withColumns(
        {name: F.sum(name).over(running_window) for name in sum_cols}
    )
    # Only the first group in a slice can start in an earlier slice, so at most one row per slice is broadcast.
    return (
        join_on_keys(local_sums, broadcast(offsets), [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: coalesce_zero(name) + coalesce_zero(f"_carried_{name}")
                for name in sum_cols
            }
        )
        .drop(*(f"_carried_{name}" for name in sum_cols))
    )
