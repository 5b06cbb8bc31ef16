"""Queries that write report folders and return the report lines."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.columns import ACCOUNT_KEYS
from tallybook.frames import join_on_keys
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.names import ALL, LAST, UPTO
from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.jobs.loads import archive_postings, load_typed_ledger
from tallybook.jobs.report_run import (
    ReportOptions,
    ReportSet,
    compute_reports,
    run_report,
)
from tallybook.jobs.republish import republish_changed
from tallybook.operators.archive import summarize_balance_sources
from tallybook.operators.editions import (
    compare_report_versions,
    build_version_history,
    with_report_metrics,
)
from tallybook.operators.ordering import with_line_numbers
from tallybook.operators.reports import upto_report
from tallybook.operators.totals import balance_totals
from tallybook.plans.workspace import (
    AS_OF,
    RUN_TIME,
    read_ledger_table,
    resolve_output_dir,
    table_path,
)
from tallybook.sinks.report_folders import WriteStopped, write_report
from tallybook.sources.published import list_published_reports, read_report_lines
from tallybook.storage.scratch import materialize, scratch_scope


def report_last_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the report for the last complete month."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(LAST, MONTH, as_of=as_of)
    )


def report_last_quarter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the report for the last complete quarter."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(LAST, QUARTER, as_of=as_of)
    )


def report_upto_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report cumulative balances over all history through the last complete month."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(UPTO, MONTH, as_of=as_of)
    )


def report_upto_quarter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report cumulative balances over all history through the last complete quarter."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(UPTO, QUARTER, as_of=as_of)
    )


def report_all_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one report for each month that has postings."""
    return _run_report_lines(spark, data_dir, output_dir, ReportOptions(ALL, MONTH))


def report_all_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one report for each quarter that has postings."""
    return _run_report_lines(spark, data_dir, output_dir, ReportOptions(ALL, QUARTER))


def report_named_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_expr: str = "2017Q1",
) -> DataFrame:
    """Write the report for a given month or quarter."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(range_expr=range_expr)
    )


def report_range_each(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_expr: str = "2017M10-2018M01",
) -> DataFrame:
    """Write a separate report for each period in a dash-separated range."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(range_expr=range_expr)
    )


def report_range_span(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_expr: str = "2016Q3..2017Q2",
) -> DataFrame:
    """Write one combined report for a span of periods."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(range_expr=range_expr)
    )


def report_range_mixed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_expr: str = "2017Q1, 2017M01-2018M03, 2018M04..2018M06, 2017Q01, 2018M13, 2018Q3..2018Q1",
) -> DataFrame:
    """Write reports for a list of periods, ranges and spans, deduplicating items and skipping invalid ones."""
    return _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(range_expr=range_expr)
    )


def report_from_typed_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load a typed ledger table, then write last quarter's report, reading only its three monthly partitions."""
    output_dir = resolve_output_dir(spark, output_dir)
    load_typed_ledger(
        read_ledger_table(spark, data_dir),
        f"{output_dir}/ledger",
        f"{output_dir}/quarantine",
    )
    options = ReportOptions(LAST, QUARTER, as_of=as_of)
    return run_report(
        spark, f"{output_dir}/ledger", f"{output_dir}/reports", options, "parquet"
    ).lines


def report_after_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    cutoff_date: date = date(2017, 12, 31),
) -> DataFrame:
    """Archive old postings, then report cumulative balances through last month using only the live table."""
    output_dir = resolve_output_dir(spark, output_dir)
    live_df = archive_postings(
        read_ledger_table(spark, data_dir),
        cutoff_date,
        f"{output_dir}/archive",
        f"{output_dir}/live",
    )
    options = ReportOptions(UPTO, MONTH, as_of=as_of)
    lines_df = run_report(
        spark, f"{output_dir}/live", f"{output_dir}/reports", options, "parquet"
    ).lines
    balance_sources_df = summarize_balance_sources(
        live_df, Period.before(as_of, MONTH).last_month
    )
    return join_on_keys(lines_df, balance_sources_df, ACCOUNT_KEYS).select(
        "period", *balance_sources_df.columns, "total"
    )


def report_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the cumulative report through last quarter as one sorted file, and return it with line numbers."""
    lines_df = materialize(
        upto_report(read_ledger_table(spark, data_dir), QUARTER, as_of).drop("period")
    )
    write_report(lines_df, resolve_output_dir(spark, output_dir))
    return with_line_numbers(lines_df).select("line_no", *ACCOUNT_KEYS, "total")


def csv_report_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full ledger's account totals to a single report file and read it back."""
    report_dir = resolve_output_dir(spark, output_dir)
    write_report(balance_totals(read_ledger_table(spark, data_dir)), report_dir)
    return read_report_lines(spark, report_dir).drop("report")


def csv_fanout_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each quarterly report to its own folder and read the lines back, labeled with the folder name."""
    output_dir = resolve_output_dir(spark, output_dir)
    _run_report_lines(
        spark, data_dir, output_dir, ReportOptions(ALL, QUARTER, run_time=run_time)
    )
    return read_report_lines(spark, output_dir)


def report_rerun_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = datetime(2018, 10, 1, 6),
    second_run: datetime = RUN_TIME,
) -> DataFrame:
    """Write last quarter's report, then rerun it to include late-arriving rows. Both versions are retained."""
    ledger_df, output_dir = read_ledger_table(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    original_df, rerun_df = (
        _write_report_version(
            ledger_df, output_dir, ReportOptions(LAST, QUARTER, run_time=run_time)
        ).named_lines()
        for run_time in (first_run, second_run)
    )
    return original_df.unionByName(rerun_df).select("report", *ACCOUNT_KEYS, "total")


def report_history_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = datetime(2017, 12, 15, 6),
    second_run: datetime = RUN_TIME,
) -> DataFrame:
    """Write two versions of all quarterly reports, then compare them using only the published folders."""
    ledger_df = read_ledger_table(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    for run_time in (first_run, second_run):
        _write_report_version(
            ledger_df, output_dir, ReportOptions(ALL, QUARTER, run_time=run_time)
        )
    comparison_df = compare_report_versions(
        list_published_reports(spark, output_dir), read_report_lines(spark, output_dir)
    )
    return comparison_df.drop("prefix", "mode")


def report_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    stop_at: float = 0.5,
) -> DataFrame:
    """Simulate failure recovery by interrupting a run of all quarterly reports mid-write and resuming it.

    ``stop_at`` is the maximum fraction of reports completed before the interruption. Returns each report's
    metrics, computed from the written files.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    options = ReportOptions(ALL, QUARTER, run_time=run_time)
    _write_until_stopped(
        compute_reports(read_ledger_table(spark, data_dir), options),
        output_dir,
        stop_at,
    )
    run_report(spark, table_path(data_dir, "ledger"), output_dir, options, resume=True)

    reports_df = list_published_reports(spark, output_dir).filter(
        col("run_at") == timestamp_ntz_literal(run_time)
    )
    metrics_df = with_report_metrics(
        reports_df, read_report_lines(spark, output_dir), "report"
    )
    return metrics_df.select("period", "report", "line_count", "sum_of_totals")


def republish_changed_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (
        datetime(2018, 11, 1, 6),
        datetime(2018, 11, 2, 6),
        RUN_TIME,
    ),
) -> DataFrame:
    """Refresh the monthly reports over several runs, publishing new versions only for the months that changed.

    Each run reads only the rows loaded before it. Returns each version's metrics, computed from the written files.
    """
    ledger_df = read_ledger_table(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    for run_time in run_times:
        with scratch_scope():
            republish_changed(
                ledger_df.filter(col("loaded_at") < timestamp_ntz_literal(run_time)),
                output_dir,
                run_time,
            )
    history_df = build_version_history(
        list_published_reports(spark, output_dir),
        read_report_lines(spark, output_dir, "string"),
    )
    return history_df.select(
        "period", "run_at", "line_count", "changed_lines", "sum_of_totals"
    )


def _run_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None, options: ReportOptions
) -> DataFrame:
    return run_report(
        spark,
        table_path(data_dir, "ledger"),
        resolve_output_dir(spark, output_dir),
        options,
    ).lines


def _write_report_version(
    ledger_df: DataFrame, output_dir: str, options: ReportOptions
) -> ReportSet:
    """Write point-in-time reports using only the rows loaded before ``options.run_time``."""
    reports = compute_reports(
        ledger_df.filter(col("loaded_at") < timestamp_ntz_literal(options.run_time)),
        options,
    )
    reports.write(output_dir)
    return reports


def _write_until_stopped(reports: ReportSet, output_dir: str, stop_at: float) -> None:
    """Start writing all reports, aborting each task when it reaches a quarter past the ``stop_at`` fraction."""
    folders = sorted(row.folder for row in reports.folders.collect())
    stop_folders = folders[min(int(len(folders) * stop_at), len(folders) - 1) :]
    with suppress(WriteStopped):
        reports.write(output_dir, stop=lambda folder: folder in stop_folders)
