"""Run a streaming job on a schedule, using static DataFrames as input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallybook.frames import range_bucket_id
from tallybook.storage.batch_tables import AppendTable
from tallybook.storage.files import get_storage
from tallybook.storage.scratch import materialize
from tallybook.streaming.job import StreamJob

_CHUNK_COLUMN = "_instalment"


def feed(job: StreamJob, df: DataFrame, batch_id: int) -> None:
    """Append ``df`` to the job's feed table, then run the job until all new data is processed.

    The append is idempotent: it is skipped if an earlier call used the same ``batch_id``.
    """
    table = _feed_table(job)
    table.append(batch_id, df)
    job.start(table.read_stream(df.schema)).awaitTermination()


def feed_new_rows(job: StreamJob, df: DataFrame) -> None:
    """Call :func:`feed` with the rows of ``df`` not yet in the feed table. If there are none, nothing is written."""
    table = _feed_table(job)
    num_batches = len(table.batch_ids())
    if num_batches:
        df = materialize(df.join(table.read(), df.columns, "left_anti"))
    feed(job, df, num_batches - 1 if num_batches and df.isEmpty() else num_batches)


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Feed historical batches to ``job`` in order and return its result. Safe to rerun after an interruption."""
    for batch_id, batch_df in enumerate(batches):
        feed(job, batch_df, batch_id)
    return job.result()


def replay_in_chunks(
    job: StreamJob, df: DataFrame, order_by: str, count: int = 3
) -> DataFrame:
    """Like :func:`replay`, but split ``df`` into ``count`` equal-width ranges of ``order_by``.

    Chunks not yet in the feed table are staged in a single pass, then renamed into the table one at a time.
    """
    table = _feed_table(job)
    chunk_id = range_bucket_id(df, order_by, count)
    num_fed_chunks = len(table.batch_ids())
    with get_storage(job.spark, table.path).staging(table.path) as staging_dir:
        if num_fed_chunks < count:
            pending_df = df.withColumn(_CHUNK_COLUMN, chunk_id).filter(
                chunk_id >= num_fed_chunks
            )
            pending_df.write.partitionBy(_CHUNK_COLUMN).parquet(staging_dir)
        for batch_id in range(count):
            table.adopt(batch_id, f"{staging_dir}/{_CHUNK_COLUMN}={batch_id}")
            feed(job, df.filter(chunk_id == batch_id), batch_id)
    return job.result()


def _feed_table(job: StreamJob) -> AppendTable:
    return AppendTable(job.spark, f"{job.state_dir}/feed")
