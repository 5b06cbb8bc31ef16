"""Generic DataFrame helpers with no ledger-specific logic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date, unix_date, xxhash64
from pyspark.sql.types import NumericType

from tallybook.session import task_count


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in an exploded single-element array so that Catalyst cannot inline it.

    An expensive parse is then evaluated once per row, rather than in every filter and aggregate that references it.
    """
    return explode(array(value))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR. Builds a balanced tree, as a long chain would overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, consistent with how account keys are compared."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def split_by_boundaries(
    df: DataFrame, value: Column, boundaries: Sequence[Column]
) -> list[DataFrame]:
    """Split ``df`` into half-open ranges of ``value`` at ``boundaries``. The first and last ranges are unbounded."""
    lower_filters = [lit(True), *(value >= boundary for boundary in boundaries)]
    upper_filters = [*(value < boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def range_bucket_id(df: DataFrame, order_by: str, num_buckets: int) -> Column:
    """Return the zero-based equal-width bucket id of ``order_by``, a non-null temporal or numeric column."""
    value = col(order_by)
    if not isinstance(df.schema[order_by].dataType, NumericType):
        value = unix_date(to_date(value))
    low, high = (bound or 0 for bound in df.agg(F.min(value), F.max(value)).first())
    return sum(
        (
            (value >= low + (high - low) * i // num_buckets).cast("int")
            for i in range(1, num_buckets)
        ),
        lit(0),
    )


def split_into_range_buckets(
    df: DataFrame, order_by: str, num_buckets: int = 3
) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per :func:`range_bucket_id` bucket."""
    bucket_id = range_bucket_id(df, order_by, num_buckets)
    return [df.filter(bucket_id == i) for i in range(num_buckets)]


def spread(work_items: DataFrame, *keys: Column | str, min_tasks: int = 1) -> DataFrame:
    """Repartition rows that each represent expensive work, such as reading a file, across the whole cluster.

    Such rows are tiny, so Spark would otherwise coalesce them into one task. It would also skip the shuffle if they
    were already partitioned by ``keys``, so a hash of the keys is used as the partitioning expression.
    """
    return work_items.repartition(
        max(task_count(work_items.sparkSession), min_tasks), xxhash64(*keys)
    )
