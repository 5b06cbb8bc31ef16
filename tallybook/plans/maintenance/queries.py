"""Queries that write or update ledger tables and return the written data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.columns import LEDGER_COLUMNS
from tallybook.frames import split_by_boundaries
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.jobs.loads import (
    MonthlyTotalsTable,
    archive_postings,
    load_typed_ledger,
    merge_corrections,
)
from tallybook.jobs.quarter_close import close_quarter
from tallybook.operators.corrections import compute_restated_totals
from tallybook.operators.versions import posting_versions
from tallybook.plans.workspace import (
    AS_OF,
    read_ledger_table,
    resolve_output_dir,
    read_table,
)
from tallybook.sinks.tables import replace_table
from tallybook.storage.scratch import scratch_scope


def ledger_validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw ledger into a typed table partitioned by month, quarantine undated rows, and reconcile all rows."""
    output_dir = resolve_output_dir(spark, output_dir)
    return load_typed_ledger(
        read_ledger_table(spark, data_dir),
        f"{output_dir}/ledger",
        f"{output_dir}/quarantine",
    )


def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = date(2017, 12, 31),
) -> DataFrame:
    """Archive postings through ``cutoff_date`` and return the live table, where brought-forward balances replace them."""
    output_dir = resolve_output_dir(spark, output_dir)
    return archive_postings(
        read_ledger_table(spark, data_dir),
        cutoff_date,
        f"{output_dir}/archive",
        f"{output_dir}/live",
    )


def monthly_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge_dates: Sequence[date] = (
        date(2018, 9, 1),
        date(2018, 10, 1),
        date(2018, 11, 1),
    ),
) -> DataFrame:
    """Upsert monthly totals in batches: the rows loaded before each of ``merge_dates``, then the remaining rows."""
    totals_table = MonthlyTotalsTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/monthly_totals"
    )
    batches = split_by_boundaries(
        read_ledger_table(spark, data_dir),
        col("loaded_at"),
        [timestamp_ntz_literal(merge_date) for merge_date in merge_dates],
    )
    for batch_id, batch_df in enumerate(batches):
        totals_table.merge(batch_id, batch_df)
    return totals_table.read()


def corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger with updates, inserts and deletes applied, and quarantine invalid corrections."""
    output_dir = resolve_output_dir(spark, output_dir)
    ledger_df = read_ledger_table(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "ledger_corrections")
    corrected_df = merge_corrections(
        ledger_df, corrections_df, f"{output_dir}/ledger", f"{output_dir}/quarantine"
    )
    return corrected_df.select("trx_id", *LEDGER_COLUMNS, "origin")


def corrections_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals changed by corrections, including those that move postings between months or accounts."""
    return compute_restated_totals(
        read_ledger_table(spark, data_dir),
        read_table(spark, data_dir, "ledger_corrections"),
    )


def quarter_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Close and publish last quarter, and return a reconciliation of each account's raw and closed totals."""
    ledger_df = read_ledger_table(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "ledger_corrections")
    return close_quarter(
        ledger_df, corrections_df, resolve_output_dir(spark, output_dir), as_of
    )


def posting_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full version history of every posting to support point-in-time queries on the ledger."""
    with scratch_scope():
        versions_df = posting_versions(
            read_ledger_table(spark, data_dir),
            read_table(spark, data_dir, "ledger_corrections"),
        )
        return replace_table(
            versions_df, f"{resolve_output_dir(spark, output_dir)}/posting_versions"
        )
