"""Queries on the ``range_requests`` and ``report_runs`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date

from tallybook.functions.names import DEFAULT_PREFIX, RANGE, build_report_name
from tallybook.functions.periods import MONTH, QUARTER, period_label, previous_period
from tallybook.jobs.run_table import execute_runs
from tallybook.operators import ranges
from tallybook.operators.postings import filter_by_month_range
from tallybook.operators.runs import validate_runs, plan_reports
from tallybook.operators.statements import statements
from tallybook.plans.workspace import read_ledger_table, resolve_output_dir, read_table

_WINDOW_COLUMNS = ("request_id", "period", "freq", "lo_month", "hi_month")


def previous_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last complete month and quarter as of each request's date."""
    label_columns = (
        period_label(previous_period("as_of", freq), freq).alias(f"previous_{freq}")
        for freq in (MONTH, QUARTER)
    )
    request_dates_df = _read_requests(spark, data_dir).select(
        "request_id", to_date("requested_at").alias("as_of")
    )
    return request_dates_df.select("*", *label_columns)


def previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last complete month as of each request's date."""
    return previous_periods(spark, data_dir).drop("previous_quarter")


def previous_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last complete quarter as of each request's date."""
    return previous_periods(spark, data_dir).drop("previous_month")


def request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into one row per item, with the form, frequency and month bounds of valid items."""
    items_df = ranges.parse_request_items(_read_requests(spark, data_dir))
    return items_df.select(
        "request_id", "pos", "item", "form", "freq", "lo_month", "hi_month"
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request item, returning its normalized first and last periods or the reason it is invalid."""
    items_df = ranges.with_boundary_labels(
        ranges.parse_request_items(_read_requests(spark, data_dir))
    )
    return items_df.select(
        "request_id", "pos", "item", "status", "form", "first_period", "last_period"
    )


def expand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand dash-separated ranges into one window per period, including across year boundaries."""
    requests_df = _read_requests(spark, data_dir).select("request_id", "range_expr")
    return ranges.distinct_windows(requests_df, [ranges.EACH])


def span_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one window for each span or single-period item."""
    requests_df = _read_requests(spark, data_dir).select("request_id", "range_expr")
    return ranges.distinct_windows(requests_df, [ranges.SINGLE, ranges.SPAN])


def report_windows(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return each request's distinct windows with their labels, month bounds and report folder names."""
    windows_df = ranges.distinct_windows(_read_requests(spark, data_dir))
    report_name = build_report_name(
        lit(prefix), lit(RANGE), col("period"), col("requested_at")
    )
    return windows_df.select(*_WINDOW_COLUMNS, report_name.alias("report"))


def distributor_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributor's totals for each window of each request."""
    return statements(
        _read_requests(spark, data_dir), read_ledger_table(spark, data_dir)
    )


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the options of each submitted run, returning its status and, if valid, its route."""
    return validate_runs(_read_runs(spark, data_dir)).select(
        "run_id", "status", "route"
    )


def report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the submitted runs, listing the name and output directory of each report they would write."""
    months_df = (
        filter_by_month_range(read_ledger_table(spark, data_dir))
        .select("month_index")
        .distinct()
    )
    reports_df = plan_reports(_read_runs(spark, data_dir), months_df)
    return reports_df.select("run_id", "output_dir", "period", "report")


def report_runs_by_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute all valid ``last``, ``upto`` and ``all`` runs, and return a log of the reports written."""
    runs_df = _read_runs(spark, data_dir).filter(isnull("range_expr"))
    return execute_runs(
        runs_df,
        read_ledger_table(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def report_runs_by_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute all valid range runs, and return a log of the reports written."""
    runs_df = _read_runs(spark, data_dir).filter(isnotnull("range_expr"))
    return execute_runs(
        runs_df,
        read_ledger_table(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    ).drop("report")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "range_requests")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_runs")
