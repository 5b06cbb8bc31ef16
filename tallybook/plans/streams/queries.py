"""Queries that replay a stored table through a streaming job, stopping and resuming the job after each chunk."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.columns import LEDGER_COLUMNS
from tallybook.frames import split_into_range_buckets
from tallybook.plans.workspace import read_ledger_table, resolve_output_dir, read_table
from tallybook.sources.file_tree import unpack_files
from tallybook.streaming.alerts import NegativeBalanceAlerts
from tallybook.streaming.corrections import CorrectedTotals
from tallybook.streaming.job import StreamJob
from tallybook.streaming.landing import LandingTotals
from tallybook.streaming.replay import replay_in_chunks
from tallybook.streaming.statements import StatementRequests
from tallybook.streaming.totals import DeduplicatedBalances, MonthClose, MonthlyTotals


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly report lines from streaming postings, with no limit on late data."""
    return _replay_ledger(
        MonthlyTotals(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_month_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close each month after its grace period, and record late postings as adjustments in the open month."""
    return _replay_ledger(
        MonthClose(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_dedup_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain account balances, deduplicating redelivered postings."""
    return _replay_ledger(
        DeduplicatedBalances(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_negative_balance_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever incoming postings take an account's balance below zero."""
    return _replay_ledger(
        NegativeBalanceAlerts(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply streaming corrections to quarterly totals. Corrections arrive in ID order, which is not chronological."""
    job = CorrectedTotals(
        spark, resolve_output_dir(spark, output_dir), read_ledger_table(spark, data_dir)
    )
    return replay_in_chunks(
        job, read_table(spark, data_dir, "ledger_corrections"), "correction_id"
    )


def stream_statement_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process streaming range requests, using only the postings available as of each request's timestamp."""
    job = StatementRequests(
        spark, resolve_output_dir(spark, output_dir), read_ledger_table(spark, data_dir)
    )
    return replay_in_chunks(
        job, read_table(spark, data_dir, "range_requests"), "requested_at"
    )


def stream_landing_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay file arrivals in order, adding each delivery to the totals once its data and marker files both exist."""
    output_dir = resolve_output_dir(spark, output_dir)
    job = LandingTotals(spark, output_dir, f"{output_dir}/landing")
    for batch_df in split_into_range_buckets(
        read_table(spark, data_dir, "landing_files"), "modified_at"
    ):
        unpack_files(batch_df, job.landing_dir)
        job.poll()
    return job.result()


def _replay_ledger(job: StreamJob, data_dir: str) -> DataFrame:
    postings_df = read_ledger_table(job.spark, data_dir).select(
        "trx_id", *LEDGER_COLUMNS, "loaded_at"
    )
    return replay_in_chunks(job, postings_df, "loaded_at")
