"""Parquet tables with exactly-once batch writes.

Each batch is written to its own directory and becomes visible only once its commit marker exists in ``_commits``.
Writes are therefore atomic and idempotent: an interrupted write leaves the table unchanged, and replaying a batch
is a no-op. Concurrent writers are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from tallybook.frames import join_on_keys
from tallybook.storage.clustering import BUCKET_COLUMN, cluster_by_keys, prune_by_keys
from tallybook.storage.files import get_storage
from tallybook.storage.paths import qualify_path
from tallybook.storage.scratch import materialize

COMMITS_DIR = "_commits"

# A batch directory holds the batch's rows, a revision of those rows, or a full table snapshot as of that batch.
_ROWS = "rows"
_REVISED = "revised"
_SNAPSHOT = "snapshot"


class _Batch(NamedTuple):
    id: int
    kind: str
    revision: int = 0

    @classmethod
    def in_folder(cls, name: str) -> "_Batch":
        kind, batch_id, *revision = name.split("-")
        return cls(int(batch_id), kind, *map(int, revision))

    @property
    def folder(self) -> str:
        return f"{self.kind}-{self.id:08d}" + (
            f"-{self.revision:08d}" if self.revision else ""
        )


class BatchTable:
    """Base class for append and keyed tables. Batches must be written in increasing ID order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._storage = get_storage(spark, self.path)
        self._schema: StructType | None = None

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those lower than ``before``."""
        return [batch.id for batch in self._batches(before)]

    def needs(self, batch_id: int) -> bool:
        """Return True if the batch has not been committed yet."""
        committed_ids = self.batch_ids()
        if (
            committed_ids
            and batch_id < committed_ids[-1]
            and batch_id not in committed_ids
        ):
            raise ValueError(
                f"batch {batch_id} comes after batch {committed_ids[-1]} of {self.path}"
            )
        return batch_id not in committed_ids

    def _batches(self, before: int | None = None) -> list[_Batch]:
        """Return the latest committed revision of each batch."""
        commits = (
            _Batch.in_folder(name)
            for name in self._storage.names(f"{self.path}/{COMMITS_DIR}")
            if name[0] != "."
        )
        latest_by_id = {
            batch.id: batch
            for batch in sorted(commits, key=attrgetter("id", "revision"))
        }
        return [
            batch
            for batch in latest_by_id.values()
            if before is None or batch.id < before
        ]

    def _commit(
        self, batch: _Batch, df: DataFrame, expected_count: int | None = None
    ) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{batch.folder}")
        self._schema = df.schema
        if (
            expected_count is not None
            and (actual_count := self._scan([batch]).count()) != expected_count
        ):
            raise RuntimeError(
                f"batch {batch.id} of {self.path} would have {actual_count} rows instead of {expected_count}"
            )
        self._mark(batch)

    def _mark(self, batch: _Batch) -> None:
        self._storage.write(f"{self.path}/{COMMITS_DIR}/{batch.folder}")

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        if not batches:
            raise LookupError(f"no batch has been written to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(f"{self.path}/{batch.folder}" for batch in batches))
        self._schema = df.schema
        return df


class AppendTable(BatchTable):
    """A table in which each batch appends rows."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        if self.needs(batch_id):
            self._commit(_Batch(batch_id, _ROWS), df)

    def revise(
        self,
        batch_id: int,
        revision: int,
        filter_fn: Callable[[DataFrame], DataFrame],
        removed: int,
    ) -> None:
        """Rewrite a batch with only the rows that ``filter_fn`` returns, unless ``revision`` was already applied.

        Raises ``RuntimeError`` and leaves the batch unchanged if the number of rows dropped differs from ``removed``.
        """
        (current,) = (batch for batch in self._batches() if batch.id == batch_id)
        if current.revision < revision:
            df = self._scan([current])
            self._commit(
                _Batch(batch_id, _REVISED, revision),
                filter_fn(df),
                df.count() - removed,
            )

    def adopt(self, batch_id: int, source_dir: str) -> None:
        """Commit a directory of Parquet files as a batch by renaming it. It must be on the table's file system.

        If ``source_dir`` is missing, or an interrupted write occupies the target, the batch is left for :meth:`append`.
        """
        batch = _Batch(batch_id, _ROWS)
        target_dir = f"{self.path}/{batch.folder}"
        if (
            self.needs(batch_id)
            and self._storage.exists(source_dir)
            and not self._storage.exists(target_dir)
        ):
            self._storage.move(source_dir, target_dir)
            self._mark(batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before batch ``before``."""
        return self._scan(self._batches(before))

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the rows of one or more batches."""
        return self._scan([batch for batch in self._batches() if batch.id in batch_ids])

    def read_stream(self, schema: StructType) -> DataFrame:
        """Read the table as a stream. The query must not run concurrently with a write."""
        return self.spark.readStream.schema(schema).parquet(f"{self.path}/{_ROWS}-*")


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, in which each batch is an upsert. Null is a valid key value.

    A batch writes only the changed rows. Every ``compact_every`` batches the table is compacted into a full snapshot,
    which bounds the number of row versions a reader has to merge. An ``indexed`` table is clustered by key, which
    adds a shuffle to each write but lets selective lookups skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
        indexed: bool = False,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_every = compact_every
        self.indexed = indexed

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique in ``df``."""
        if not self.needs(batch_id):
            return
        df = df.withColumn("_batch", lit(batch_id).cast("long"))
        kind = _ROWS
        if len(self._live_batches()) >= self.compact_every:
            df = self._newest(self.versions().unionByName(df))
            kind = _SNAPSHOT
        self._commit(
            _Batch(batch_id, kind),
            cluster_by_keys(df, self.keys) if self.indexed else df,
        )

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge ``changes_df`` into the stored rows, using one aggregate function per column, such as ``sum``."""
        if not self.needs(batch_id):
            return
        if self.batch_ids():
            changes_df = materialize(changes_df)
            changes_df = (
                self.lookup(changes_df)
                .unionByName(changes_df)
                .groupBy(*self.keys)
                .agg(
                    *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
                )
            )
        self.upsert(batch_id, changes_df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before batch ``before``."""
        return self._newest(self.versions(before)).drop("_batch")

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, which should not contain duplicate keys."""
        stored_df = self._scan(self._live_batches(before))
        stored_df = (
            prune_by_keys(stored_df, keys_df, self.keys) if self.indexed else stored_df
        )
        return self._newest(
            join_on_keys(stored_df, keys_df.select(*self.keys), self.keys, "left_semi")
        ).drop("_batch")

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the current rows and the versions superseded since the last compaction, without a shuffle."""
        return self._scan(self._live_batches(before)).drop(BUCKET_COLUMN)

    def _live_batches(self, before: int | None = None) -> list[_Batch]:
        batches = self._batches(before)
        start = max(
            (index for index, batch in enumerate(batches) if batch.kind == _SNAPSHOT),
            default=0,
        )
        return batches[start:]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [name for name in versions_df.columns if name not in self.keys]
        return versions_df.groupBy(*self.keys).agg(
            *(max_by(name, "_batch").alias(name) for name in value_columns)
        )
