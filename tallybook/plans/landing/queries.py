"""Queries on the landing directories stored in the ``landing_files`` and ``branch_files`` tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.columns import ACCOUNT_KEYS, CENTS_TYPE, LEDGER_COLUMNS
from tallybook.frames import split_by_boundaries
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.names import ALL, UPTO
from tallybook.functions.periods import MONTH, QUARTER
from tallybook.jobs.loads import IncrementalLoader
from tallybook.jobs.report_run import ReportOptions, run_landing_report, run_report
from tallybook.jobs.verified_load import load_verified, run_verified_report
from tallybook.jobs.withdrawals import WithdrawalManager
from tallybook.operators import delivery_checks
from tallybook.operators.deliveries import parse_stored_deliveries, with_layout
from tallybook.operators.postings import with_amount
from tallybook.plans.workspace import (
    AS_OF,
    resolve_output_dir,
    read_table,
    restore_landing,
)
from tallybook.sinks.tables import replace_table
from tallybook.sources import landing
from tallybook.sources.file_tree import unpack_files
from tallybook.sources.ledger import CSV, read_ledger


def file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every CSV delivery in the landing directory and whether its marker file exists."""
    landing_dir = restore_landing(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    return landing.build_file_manifest(spark, landing_dir)


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the ledger columns as strings from all deliveries with a valid header, ignoring marker files."""
    landing_dir = restore_landing(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    return read_ledger(spark, landing_dir, CSV).select("file_path", *LEDGER_COLUMNS)


def ready_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries with a marker file into a ledger table, and record skipped files in a separate table."""
    output_dir = resolve_output_dir(spark, output_dir)
    deliveries = landing.read_ready_deliveries(
        spark, restore_landing(spark, data_dir, output_dir)
    )
    deliveries.name_ignored(f"{output_dir}/ignored_files")
    ledger_df = with_amount(deliveries.ledger()).select(
        "file_path", "trx_dt", *ACCOUNT_KEYS, col("amount").alias("bal_amt")
    )
    return replace_table(ledger_df, f"{output_dir}/ledger")


def csv_folder_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the cumulative report through last month directly from all landed CSV files, ignoring marker files."""
    output_dir = resolve_output_dir(spark, output_dir)
    landing_dir = restore_landing(spark, data_dir, output_dir)
    return run_report(
        spark,
        landing_dir,
        f"{output_dir}/reports",
        ReportOptions(UPTO, MONTH, as_of=as_of),
        CSV,
    ).lines


def landing_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled job end to end: read the deliveries with a marker file and write one report per quarter."""
    output_dir = resolve_output_dir(spark, output_dir)
    landing_dir = restore_landing(spark, data_dir, output_dir)
    return run_landing_report(
        spark, landing_dir, f"{output_dir}/reports", ReportOptions(ALL, QUARTER)
    ).lines


def landing_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_dates: Sequence[date] = (date(2017, 1, 1), date(2018, 1, 1)),
) -> DataFrame:
    """Replay file arrivals in order, loading incrementally on each of ``load_dates`` and once at the end.

    Returns the files ingested by each load.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    loader = IncrementalLoader(spark, f"{output_dir}/landing", output_dir)
    for batch_df in split_by_boundaries(
        _read_landing_files(spark, data_dir),
        col("modified_at"),
        [timestamp_ntz_literal(load_date) for load_date in load_dates],
    ):
        unpack_files(batch_df, loader.landing_dir)
        loader.load()
    return loader.loaded_files()


def delivery_backout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries with a marker file, back out duplicates, and return the affected quarterly report lines."""
    output_dir = resolve_output_dir(spark, output_dir)
    IncrementalLoader(
        spark, restore_landing(spark, data_dir, output_dir), output_dir
    ).load()
    withdrawal_manager = WithdrawalManager(spark, output_dir)
    withdrawal_manager.withdraw(
        delivery_checks.find_duplicate_files(_read_landing_files(spark, data_dir))
    )
    return withdrawal_manager.distortions(QUARTER)


def branch_verified_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quarterly reports from the branch exports that pass trailer validation, and quarantine the rest."""
    output_dir = resolve_output_dir(spark, output_dir)
    landing_dir = restore_landing(spark, data_dir, output_dir, "branch_files")
    lines_df = run_verified_report(
        spark, landing_dir, output_dir, ReportOptions(ALL, QUARTER)
    ).lines
    return lines_df.withColumn("total", col("total").cast(CENTS_TYPE))


def branch_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return branch postings that no trailer verifies, with file, line number and reason, to request redelivery."""
    output_dir = resolve_output_dir(spark, output_dir)
    return load_verified(
        spark, restore_landing(spark, data_dir, output_dir, "branch_files"), output_dir
    ).quarantine


def branch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each usable branch delivery is complete, based on its trailers and final line ending."""
    return delivery_checks.completeness(
        with_layout(
            parse_stored_deliveries(read_table(spark, data_dir, "branch_files"))
        )
    )


def csv_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header validity and malformed line count of each delivery."""
    return delivery_checks.scan_audit(_read_deliveries(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred data type of each ledger column in each delivery."""
    return delivery_checks.infer_types(_read_deliveries(spark, data_dir))


def landing_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with a marker file that duplicate an earlier file's content and would be double-counted."""
    return delivery_checks.find_duplicate_files(_read_landing_files(spark, data_dir))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each usable delivery is complete, based on its trailer and final line ending."""
    return delivery_checks.completeness(_read_deliveries(spark, data_dir))


def overdue_markers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find deliveries whose marker file was, or still is, over a day late, along with the amount delayed."""
    return delivery_checks.find_overdue_deliveries(
        _read_landing_files(spark, data_dir), as_of
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_layout(parse_stored_deliveries(_read_landing_files(spark, data_dir)))


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
