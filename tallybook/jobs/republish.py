"""Incrementally republish reports, writing a new version only for periods whose report has changed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.names import ALL, DEFAULT_PREFIX
from tallybook.functions.periods import MONTH
from tallybook.jobs.report_run import (
    ReportOptions,
    ReportSet,
    compute_reports,
    build_report_folders,
)
from tallybook.operators.editions import find_changed_periods, get_latest_versions
from tallybook.sources.published import list_published_reports, read_report_lines
from tallybook.storage.files import get_storage
from tallybook.storage.paths import qualify_path
from tallybook.storage.scratch import materialize, materialize_result


def republish_changed(
    ledger: DataFrame,
    output_dir: str,
    run_time: datetime,
    freq: str = MONTH,
    prefix: str = DEFAULT_PREFIX,
) -> ReportSet:
    """Write and return a full new version of each period's report that differs from its latest published version.

    The completed folders in ``output_dir`` are the only record of what was published, and are never modified. A
    period that no longer has any postings gets a header-only version.

    To recover from an interrupted run, rerun it. With the same ``run_time``, only the missing versions are written.
    With a later one, partially written folders are ignored and their periods are republished.
    """
    if "/" in prefix:
        raise ValueError(
            "editions must lie directly in the output folder, so the prefix cannot have a /"
        )
    spark = ledger.sparkSession
    options = ReportOptions(ALL, freq, prefix=prefix, run_time=run_time)
    output_dir = qualify_path(spark, output_dir)
    get_storage(spark, output_dir).make_folder(output_dir)

    lines = compute_reports(ledger, options).lines
    changed_periods = materialize_result(
        lambda: find_changed_periods(
            lines, _read_latest_report_lines(spark, output_dir, options)
        )
    )
    # The number of periods is bounded by the calendar, so it is safe to broadcast and collect them here and below.
    new_versions = ReportSet(
        lines.join(broadcast(changed_periods), "period", "left_semi"),
        build_report_folders(changed_periods, options),
    )
    if not changed_periods.isEmpty():
        new_versions.write(output_dir, resume=True)
    return new_versions


def _read_latest_report_lines(
    spark: SparkSession, output_dir: str, options: ReportOptions
) -> DataFrame:
    """Read the lines of each period's latest version published before this run. Older versions are not read."""
    truncated_run_time = options.run_time.replace(
        microsecond=options.run_time.microsecond // 1000 * 1000
    )
    previous_versions = list_published_reports(spark, output_dir).filter(
        (col("prefix") == options.prefix)
        & (col("mode") == ALL)
        & (col("period").contains("M") == (options.freq == MONTH))
        & (col("run_at") < timestamp_ntz_literal(truncated_run_time))
    )
    latest_versions = materialize(
        get_latest_versions(previous_versions).select("report", "period")
    )
    lines = read_report_lines(
        spark,
        output_dir,
        "string",
        [version.report for version in latest_versions.collect()],
    )
    return lines.join(broadcast(latest_versions), "report")
