"""Incrementally updated totals over a stream of postings."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, isnull, lit

from tallybook.columns import ACCOUNT_KEYS, LEDGER_COLUMNS
from tallybook.functions.money import format_total, sum_or_zero
from tallybook.functions.periods import MONTH
from tallybook.operators.postings import dated_postings, with_amount
from tallybook.operators.reconciliation import GRACE_DAYS, open_month
from tallybook.operators.totals import account_totals, with_period_label
from tallybook.storage.batch_tables import KeyedTable
from tallybook.streaming.job import StreamJob, drain


class _AggregateJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into ``table``."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.table = KeyedTable(spark, f"{self.state_dir}/totals", self.keys)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.needs(batch_id):
            self.table.upsert(batch_id, batch_df)
        else:
            drain(batch_df)


class MonthlyTotals(_AggregateJob):
    """Report totals by month and account. There is no watermark, so late postings are always included."""

    keys = ("month_index", *ACCOUNT_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return account_totals(dated_postings(stream_df), "month_index")

    def result(self) -> DataFrame:
        totals_df = (
            self.table.read()
            .withColumn("total", format_total("exact_total"))
            .drop("exact_total")
        )
        return with_period_label(totals_df, MONTH)


class DeduplicatedBalances(_AggregateJob):
    """Account balances from a source with at-least-once delivery.

    Rows are deduplicated on ``trx_id`` and the ledger columns, however far apart they arrive. Rows with a null
    ``trx_id`` cannot be identified as duplicates and are always counted.
    """

    keys = ACCOUNT_KEYS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.select("trx_id", *LEDGER_COLUMNS)
        deduped_df = (
            df.filter(isnotnull("trx_id"))
            .mapInArrow(_deduplicate_batches, df.schema)
            .dropDuplicates()
        )
        postings_df = deduped_df.unionByName(df.filter(isnull("trx_id")))
        return account_totals(with_amount(postings_df)).withColumnRenamed(
            "row_count", "posting_count"
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle. Streaming dropDuplicates sends all copies of a row to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class MonthClose(StreamJob):
    """Books postings into months that close after a grace period.

    A posting whose month has closed is booked as an adjustment in the earliest open month. Months close based on
    the maximum ``loaded_at`` seen so far, so even out-of-order rows never change a closed month.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, grace_days: int = GRACE_DAYS
    ):
        super().__init__(spark, state_dir)
        self.grace_days = grace_days
        self.table = KeyedTable(
            spark, f"{self.state_dir}/booked", ["month_index", *ACCOUNT_KEYS]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        postings_df = dated_postings(stream_df).withColumn(
            "open_month", open_month("loaded_at", self.grace_days)
        )
        return postings_df.select(
            *ACCOUNT_KEYS,
            "amount",
            col("month_index").alias("dated_month"),
            "open_month",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.batch_ids(before=batch_id):
            earliest_open_month = (
                self.table.versions(before=batch_id).agg(F.max("open_month")).first()[0]
            )
            batch_df = batch_df.withColumn(
                "open_month",
                greatest("open_month", lit(earliest_open_month).cast("int")),
            )
        is_adjustment = col("open_month") > col("dated_month")
        booked_df = batch_df.groupBy(
            greatest("dated_month", "open_month").alias("month_index"), *ACCOUNT_KEYS
        ).agg(
            sum_or_zero("amount", ~is_adjustment).alias("regular_sum"),
            sum_or_zero("amount", is_adjustment).alias("adjustment_sum"),
            count_if(is_adjustment).alias("adjustment_rows"),
            F.max("open_month").alias("open_month"),
        )
        merge_aggs = {
            "regular_sum": F.sum,
            "adjustment_sum": F.sum,
            "adjustment_rows": F.sum,
            "open_month": F.max,
        }
        self.table.merge(batch_id, booked_df, merge_aggs)

    def result(self) -> DataFrame:
        return with_period_label(self.table.read().drop("open_month"), MONTH)
