"""Cluster Parquet data by key hash, so that selective lookups can skip most row groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

BUCKET_COLUMN = "_part"

_NUM_BUCKETS = 1 << 20

# Above this many buckets, the filter would skip so few row groups that a full scan is used instead.
_MAX_BUCKETS_IN_FILTER = 2000


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``BUCKET_COLUMN``, then rebalance and sort by it so that each written row group holds few buckets."""
    return (
        df.withColumn(BUCKET_COLUMN, _part(keys))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def prune_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune a table clustered by :func:`cluster_by_keys` to a superset of the rows whose key is in ``keys_df``."""
    typed_df = keys_df.select(*(col(key).cast(df.schema[key].dataType) for key in keys))
    buckets = [
        row[0]
        for row in typed_df.select(_part(keys))
        .distinct()
        .limit(_MAX_BUCKETS_IN_FILTER + 1)
        .collect()
    ]
    if len(buckets) <= _MAX_BUCKETS_IN_FILTER:
        df = df.filter(
            expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})")
            if buckets
            else lit(False)
        )
    return df.drop(BUCKET_COLUMN)


def _part(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).cast("int")
