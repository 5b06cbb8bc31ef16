"""Execute a table of report runs as a single batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from tallybook.functions.money import round_to_cents
from tallybook.functions.periods import MONTH
from tallybook.operators.editions import with_report_metrics
from tallybook.operators.postings import dated_postings
from tallybook.operators.runs import plan_reports, window_totals
from tallybook.operators.totals import period_totals
from tallybook.sinks.report_folders import write_reports
from tallybook.sources.ledger import as_ledger
from tallybook.storage.scratch import materialize, materialize_result


def execute_runs(runs: DataFrame, ledger: DataFrame, output_root: str) -> DataFrame:
    """Write each valid run's reports to its ``output_dir`` under ``output_root``, and return a run log.

    All runs report on ``ledger``, which is scanned once. A window shared by several runs is aggregated and sorted
    once. Invalid runs are skipped; use ``validate_runs`` to see why. The log has ``run_id``, ``period``, ``report``
    (the folder name), ``line_count`` and ``sum_of_totals``.
    """
    return materialize_result(lambda: _write_and_log(runs, ledger, output_root))


def _write_and_log(runs: DataFrame, ledger: DataFrame, output_root: str) -> DataFrame:
    monthly_totals = materialize(
        period_totals(dated_postings(as_ledger(ledger)), MONTH).drop("row_count")
    )
    window_key = concat_ws("-", "lo_month", "hi_month")
    planned_reports = plan_reports(
        runs, monthly_totals.select("month_index").distinct()
    )
    reports = materialize(planned_reports.withColumn("window", window_key))
    totals = window_totals(monthly_totals, reports).withColumns(
        {"window": window_key, "total": round_to_cents("exact_total")}
    )
    lines = materialize(totals.drop("lo_month", "hi_month", "exact_total"))

    folders = reports.withColumn("folder", concat_ws("/", "output_dir", "report"))
    write_reports(lines, folders, output_root, "window")
    return with_report_metrics(reports, lines, "window").select(
        "run_id", "period", "report", "line_count", "sum_of_totals"
    )
