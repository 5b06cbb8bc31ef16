"""Queries on individual postings, and aggregations that do not write report folders."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.columns import ACCOUNT_KEYS, LEDGER_COLUMNS
from tallybook.functions.money import format_total as printed
from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.operators import postings, totals
from tallybook.plans.workspace import (
    AS_OF,
    LEDGER_START_DATE,
    read_ledger_table,
    resolve_output_dir,
)
from tallybook.sinks.tables import replace_table

_POSTING_COLUMNS = ("trx_id", "trx_date", *ACCOUNT_KEYS, "amount")

# Default month ranges: the last complete month, all history through the ledger's first quarter, and a span
# across the year boundary at the ledger's start date.
_FIRST_MONTH = Period.containing(LEDGER_START_DATE, MONTH).first_month
_LAST_MONTH = Period.before(AS_OF, MONTH).first_month
SELECTIONS = {
    "period": (_LAST_MONTH, _LAST_MONTH),
    "upto": (None, Period.containing(LEDGER_START_DATE, QUARTER).last_month),
    "span": (_FIRST_MONTH - 1, _FIRST_MONTH + 1),
}


def with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's normalized date, month and quarter."""
    return postings.with_periods(read_ledger_table(spark, data_dir)).select(
        "trx_id", "trx_dt", "trx_date", MONTH, QUARTER
    )


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's date without the time component, or null if it cannot be parsed."""
    return with_periods(spark, data_dir).drop(MONTH, QUARTER)


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's month key, e.g. 2018M09."""
    return with_periods(spark, data_dir).drop("trx_date", QUARTER)


def quarter_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's quarter key, e.g. 2018Q3."""
    return with_periods(spark, data_dir).drop("trx_date", MONTH)


def undated_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write undated postings, which are excluded from all reports, to a rejects table with the rejection reason."""
    rejects_df = postings.undated_rows(read_ledger_table(spark, data_dir)).select(
        "trx_id", *LEDGER_COLUMNS, "reason"
    )
    return replace_table(rejects_df, f"{resolve_output_dir(spark, output_dir)}/rejects")


def filter_period(
    spark: SparkSession,
    data_dir: str,
    months: postings.MonthSpan = SELECTIONS["period"],
) -> DataFrame:
    """Return the postings in a single period."""
    return _read_dated_postings(spark, data_dir, months)


def filter_upto(
    spark: SparkSession, data_dir: str, months: postings.MonthSpan = SELECTIONS["upto"]
) -> DataFrame:
    """Return all postings up to and including a period."""
    return _read_dated_postings(spark, data_dir, months)


def filter_span(
    spark: SparkSession, data_dir: str, months: postings.MonthSpan = SELECTIONS["span"]
) -> DataFrame:
    """Return the postings in an inclusive span of periods."""
    return _read_dated_postings(spark, data_dir, months)


def period_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a report's underlying postings for all three ``SELECTIONS`` in a single scan."""
    return postings.select_postings(
        read_ledger_table(spark, data_dir), SELECTIONS
    ).select("selection", *_POSTING_COLUMNS)


def balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full ledger by account, returning both exact and report-formatted totals."""
    return totals.balance_totals(read_ledger_table(spark, data_dir))


def format_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's exact quarterly totals alongside their report-formatted strings."""
    quarterly_df = totals.period_totals(
        postings.dated_postings(read_ledger_table(spark, data_dir)), QUARTER
    )
    return totals.with_period_label(quarterly_df.drop("row_count"), QUARTER).withColumn(
        "total", printed("exact_total")
    )


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months and quarters that have postings."""
    return totals.distinct_periods(read_ledger_table(spark, data_dir))


def _read_dated_postings(
    spark: SparkSession, data_dir: str, months: postings.MonthSpan
) -> DataFrame:
    return postings.dated_postings(read_ledger_table(spark, data_dir), *months).select(
        *_POSTING_COLUMNS
    )
