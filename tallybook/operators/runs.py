"""Operators for the report runs table, where each row holds the options for one run of the report job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.names import ALL, LAST, RANGE, UPTO, build_report_name
from tallybook.functions.periods import (
    MONTHS_PER_PERIOD,
    months_per_period,
    period_label,
    period_start,
    previous_period,
)
from tallybook.operators.ranges import OK, distinct_windows, parse_valid_items
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize

MODES = (LAST, UPTO, ALL)
FREQUENCIES = tuple(MONTHS_PER_PERIOD)
RANGE_ROUTE = "range"

_RUN_COLUMNS = ("run_id", "output_dir", "name_prefix", "started_at")

# Start month of every cumulative window.
_MIN_MONTH_INDEX = 0


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add a validation ``status`` and, for valid runs, a ``route``: ``range`` if a range is given, else the mode.

    ``status`` reports the first error: ``missing_path``, ``invalid_mode``, ``invalid_freq`` or ``empty_range``.
    Mode and frequency are optional when a range is given, but are always validated if present.
    """
    with_items = parse_valid_items(runs.select("run_id", "range_expr")).select(
        "run_id", lit(True).alias("_has_item")
    )
    empty_range = when(isnotnull("range_expr") & isnull("_has_item"), "empty_range")
    return (
        runs.join(with_items.distinct(), "run_id", "left")
        .withColumn("status", coalesce(_option_error(), empty_range, lit(OK)))
        .withColumn("route", when(col("status") == OK, _route()))
        .drop("_has_item")
    )


def plan_reports(runs: DataFrame, months: DataFrame) -> DataFrame:
    """Return one row per report requested by a valid run, with its ``period``, month range and ``report`` folder name.

    ``months`` holds the ``month_index`` values that have postings. Mode ``all`` derives its periods from them.
    """
    route = col("route")
    freq = col("freq")
    start = col("_start")
    runs = runs.filter(_option_error().isNull()).withColumn("route", _route())
    mode_runs = runs.select(*_RUN_COLUMNS, "route", lower("run_freq").alias("freq"))
    periods = (
        months.select("month_index", explode(lit(list(FREQUENCIES))).alias("freq"))
        .select("freq", period_start(col("month_index"), freq).alias("_start"))
        .distinct()
    )
    mode_reports = (
        mode_runs.filter(route.isin(LAST, UPTO))
        .withColumn("_start", previous_period("started_at", freq))
        .unionByName(mode_runs.filter(route == ALL).join(periods, "freq"))
        .select(
            *_RUN_COLUMNS,
            route.alias("mode"),
            period_label(start, freq).alias("period"),
            when(route == UPTO, least(start, lit(_MIN_MONTH_INDEX)))
            .otherwise(start)
            .alias("lo_month"),
            (start + months_per_period(freq) - 1).alias("hi_month"),
        )
    )
    range_runs = runs.filter(route == RANGE_ROUTE).select(*_RUN_COLUMNS, "range_expr")
    range_reports = (
        distinct_windows(range_runs).withColumn("mode", lit(RANGE)).drop("freq")
    )
    report_name = build_report_name(
        col("name_prefix"), col("mode"), col("period"), col("started_at")
    )
    return mode_reports.unionByName(range_reports).select(
        "run_id",
        "output_dir",
        "period",
        "lo_month",
        "hi_month",
        report_name.alias("report"),
    )


def window_totals(monthly_totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Sum ``monthly_totals`` per account over each distinct ``lo_month`` to ``hi_month`` range in ``windows``.

    Cumulative windows share each account's running total, so the history is summed only once. Bounded windows
    are exploded to the months they cover and joined on ``month_index``.
    """
    month = col("month_index")
    month_counts = materialize(monthly_totals.groupBy(month).count())
    min_month, max_month = (
        lit(bound).cast("int")
        for bound in month_counts.agg(F.min(month), F.max(month)).first()
    )
    overlaps_ledger = (col("lo_month") <= max_month) & (col("hi_month") >= min_month)
    windows = windows.select("lo_month", "hi_month").distinct().filter(overlaps_ledger)
    window = struct("lo_month", "hi_month")
    is_cumulative = col("lo_month") <= _MIN_MONTH_INDEX

    windows_by_month = materialize(
        windows.filter(~is_cumulative)
        .withColumn(
            "month_index",
            explode(
                sequence(greatest("lo_month", min_month), least("hi_month", max_month))
            ),
        )
        .groupBy(month)
        .agg(collect_list(window).alias("windows"))
    )
    bounded_totals = (
        look_up(
            monthly_totals,
            windows_by_month,
            ["month_index"],
            busy=is_hot_key(month_counts, ["month_index"], weight="count"),
        )
        .select(inline("windows"), *ACCOUNT_KEYS, "exact_total")
        .groupBy("lo_month", "hi_month", *ACCOUNT_KEYS)
        .agg(F.sum("exact_total").alias("exact_total"))
    )

    # The collected windows and each account's window partition are both bounded by the number of calendar months.
    cumulative_windows = windows.filter(is_cumulative).collect()
    if not cumulative_windows:
        return bounded_totals
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy(month)
    running_totals = monthly_totals.withColumns(
        {
            "exact_total": F.sum("exact_total").over(account_window),
            "next": lead(month).over(account_window),
        }
    )
    matching_windows = F.filter(
        array(
            *(
                struct(lit(low).alias("lo_month"), lit(high).alias("hi_month"))
                for low, high in cumulative_windows
            )
        ),
        lambda bounds: (bounds["hi_month"] >= month)
        & (isnull("next") | (bounds["hi_month"] < col("next"))),
    )
    return bounded_totals.unionByName(
        running_totals.select(inline(matching_windows), *ACCOUNT_KEYS, "exact_total")
    )


def _option_error() -> Column:
    has_range = isnotnull("range_expr")
    return (
        when(isnull("input_path") | isnull("output_dir"), "missing_path")
        .when(~coalesce(lower("run_mode").isin(*MODES), has_range), "invalid_mode")
        .when(
            ~coalesce(lower("run_freq").isin(*FREQUENCIES), has_range), "invalid_freq"
        )
    )


def _route() -> Column:
    return when(isnotnull("range_expr"), RANGE_ROUTE).otherwise(lower("run_mode"))
