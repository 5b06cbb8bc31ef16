"""Report job: read a ledger and write one timestamped folder per report."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.names import (
    ALL,
    DEFAULT_PREFIX,
    LAST,
    RANGE,
    build_report_name,
)
from tallybook.functions.periods import Period
from tallybook.operators.archive import validate_archive_windows
from tallybook.operators.reports import (
    build_all_reports,
    last_report,
    parse_range,
    build_range_reports,
    upto_report,
)
from tallybook.operators.runs import FREQUENCIES, MODES
from tallybook.sinks.report_folders import StopPredicate, write_reports
from tallybook.sources.landing import (
    NOT_READY,
    read_csv_deliveries,
    read_ready_deliveries,
)
from tallybook.sources.ledger import (
    CSV,
    MIXED_CSV,
    as_ledger,
    detect_format,
    read_ledger,
)
from tallybook.storage.scratch import materialize

log = logging.getLogger(__name__)

# Folder next to the reports where each run lists the input files it skipped.
IGNORED_FILES = "_ignored_files"


@dataclass(frozen=True)
class ReportOptions:
    """Options that control which reports a run writes and how they are named.

    ``mode`` is ``last`` (the last complete period), ``upto`` (all history through it) or ``all`` (each period with
    postings); ``freq`` is ``month`` or ``quarter``. Both are case-insensitive. A ``range_expr`` overrides them.
    ``run_time`` is the timestamp in the folder names and defaults to now. ``as_of`` determines the last complete
    period and defaults to the run date.
    """

    mode: str | None = None
    freq: str | None = None
    range_expr: str | None = None
    prefix: str = DEFAULT_PREFIX
    as_of: date | None = None
    run_time: datetime = field(default_factory=datetime.now)

    def __post_init__(self) -> None:
        for option, allowed in (("mode", MODES), ("freq", FREQUENCIES)):
            value = getattr(self, option)
            if value is None and self.range_expr is not None:
                continue
            if value is None or value.lower() not in allowed:
                raise ValueError(
                    f"{option} must be one of {', '.join(allowed)}, not {value!r}"
                )
            object.__setattr__(self, option, value.lower())

    @property
    def reporting_day(self) -> date:
        return self.as_of or self.run_time.date()


@dataclass(frozen=True)
class ReportSet:
    """The reports of one run. ``lines`` holds the report rows; ``folders`` maps each ``period`` to a folder name."""

    lines: DataFrame
    folders: DataFrame

    def write(
        self, output_dir: str, resume: bool = False, stop: StopPredicate | None = None
    ) -> None:
        write_reports(self.lines, self.folders, output_dir, "period", resume, stop)

    def named_lines(self) -> DataFrame:
        """Return the report lines with their folder name in a ``report`` column."""
        return self.lines.join(
            self.folders.withColumnRenamed("folder", "report"), "period"
        )


def run_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    options: ReportOptions,
    input_format: str | None = None,
    resume: bool = False,
) -> ReportSet:
    """Read the ledger at ``input_path`` and write the reports specified by ``options`` under ``output_dir``.

    A requested report without postings is written with only its header. Folders from other runs are not modified.
    The input may be a live table produced by archiving, provided no report covers only part of the archived range.
    CSV files missing a required ledger column are skipped and listed under ``_ignored_files``.
    To resume an interrupted run, rerun it with the same ``run_time`` and ``resume=True``.
    """
    _require_paths(input_path, output_dir)
    input_format = input_format or detect_format(spark, input_path)
    if input_format in (CSV, MIXED_CSV):
        deliveries = read_csv_deliveries(
            spark, input_path, with_compressed=input_format == MIXED_CSV
        )
        reports = compute_reports(deliveries.ledger(), options)
        deliveries.name_ignored(f"{output_dir}/{IGNORED_FILES}")
    else:
        reports = compute_reports(read_ledger(spark, input_path, input_format), options)
    reports.write(output_dir, resume)
    return reports


def run_landing_report(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    options: ReportOptions,
    resume: bool = False,
) -> ReportSet:
    """Run the scheduled report job on deliveries that have a done marker. If there are none, nothing is written.

    All skipped files are listed under ``_ignored_files`` next to any reports, and the location is logged.
    """
    _require_paths(landing_dir, output_dir)
    deliveries = read_ready_deliveries(spark, landing_dir)
    reports = compute_reports(deliveries.ledger(), options)
    if deliveries.usable_bytes:
        deliveries.name_ignored(f"{output_dir}/{IGNORED_FILES}")
        reports.write(output_dir, resume)
    else:
        deliveries.name_ignored()
        if deliveries.ignored_counts.keys() <= {NOT_READY}:
            log.info("no delivery under %s is ready", landing_dir)
        else:
            log.warning(
                "every ready delivery under %s is empty, has no line feeds or lacks a ledger column",
                landing_dir,
            )
    return reports


def compute_reports(ledger: DataFrame, options: ReportOptions) -> ReportSet:
    """Compute and materialize the reports of one run, so that downstream actions do not rescan the ledger."""
    spark = ledger.sparkSession
    ledger = as_ledger(ledger)
    if options.range_expr is not None:
        range_items = parse_range(spark, options.range_expr)
        validate_archive_windows(
            ledger, [(item.lo_month, item.hi_month) for item in range_items]
        )
        lines_df = materialize(build_range_reports(ledger, range_items))
        periods_df = _create_periods_df(
            spark, {label for item in range_items for label in item.window_labels()}
        )
    elif options.mode == ALL:
        validate_archive_windows(ledger, None)
        lines_df = materialize(build_all_reports(ledger, options.freq))
        periods_df = lines_df.select("period").distinct()
    else:
        period = Period.before(options.reporting_day, options.freq)
        validate_archive_windows(
            ledger,
            [(period.first_month if options.mode == LAST else None, period.last_month)],
        )
        build_report = last_report if options.mode == LAST else upto_report
        lines_df = materialize(
            build_report(ledger, options.freq, options.reporting_day)
        )
        periods_df = _create_periods_df(spark, {period.label})
    return ReportSet(lines_df, build_report_folders(periods_df, options))


def build_report_folders(periods_df: DataFrame, options: ReportOptions) -> DataFrame:
    """Map each ``period`` to its report's ``folder`` name for the given options."""
    mode = options.mode if options.range_expr is None else RANGE
    folder_name = build_report_name(
        lit(options.prefix),
        lit(mode),
        col("period"),
        timestamp_ntz_literal(options.run_time),
    )
    return periods_df.select("period", folder_name.alias("folder"))


def _create_periods_df(spark: SparkSession, labels: set[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"period": sorted(labels)}))


def _require_paths(input_path: str | None, output_dir: str | None) -> None:
    if not input_path or not output_dir:
        raise ValueError("both an input and an output are required")
