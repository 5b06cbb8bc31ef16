"""Base class and shared helpers for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.session import copy_to_new_session, task_count
from tallybook.storage.paths import qualify_path
from tallybook.storage.scratch import scratch_scope

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables under ``state_dir``, which also holds its checkpoint.

    After a restart, Spark replays the unfinished batch with the same ID and rows. Jobs read their tables as of
    before that batch and write each batch only once, so the result matches that of an uninterrupted run.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = qualify_path(spark, state_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output. Raises ``LookupError`` before its first batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval`` (e.g. "1 minute"), process available data and stop."""
        default_conf = {
            # There is no watermark, so state is never evicted and must not be limited to executor memory.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            # Tracking the state row count would add a lookup to every write.
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            copy_to_new_session(self.prepare(stream_df), default_conf)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger_options)
            .foreachBatch(self._run_batch)
            .start(checkpointLocation=f"{self.state_dir}/progress")
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch_df, batch_id)


def drain(batch_df: DataFrame) -> None:
    """Consume an already written batch with a no-op sink. Spark only commits a batch's state as its rows are read."""
    batch_df.write.format("noop").mode("append").save()
