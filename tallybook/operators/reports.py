"""Balance reports: the total per account within a time window.

A set of reports is one DataFrame of *lines*: ``period``, the account keys and the formatted ``total``. Any number of
reports takes one scan of the ledger, and one shuffle unless many of their windows overlap.
"""

import json
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, get, lit, when

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.money import format_total
from tallybook.functions.periods import MONTHS_PER_PERIOD, Period, period_label
from tallybook.operators.postings import dated_postings, filter_by_spans, with_amount
from tallybook.operators.ranges import EACH, RangeItem, parse_valid_items
from tallybook.operators.totals import account_totals, period_totals

# With up to this many windows covering a month, exploding postings per window is cheaper than an extra shuffle.
_SMALL_WINDOW_COUNT = 4


def last_report(ledger: DataFrame, freq: str, as_of: date) -> DataFrame:
    """Build the report for the last complete month or quarter before ``as_of``."""
    period = Period.before(as_of, freq)
    postings = dated_postings(ledger, period.first_month, period.last_month)
    return _to_report_lines(account_totals(postings), lit(period.label))


def upto_report(ledger: DataFrame, freq: str, as_of: date) -> DataFrame:
    """Build one cumulative report over all history through the last complete month or quarter before ``as_of``."""
    period = Period.before(as_of, freq)
    postings = dated_postings(ledger, last_month=period.last_month)
    return _to_report_lines(account_totals(postings), lit(period.label))


def build_all_reports(ledger: DataFrame, freq: str) -> DataFrame:
    """Build one report for every month or quarter that has postings, including future periods."""
    return _to_report_lines(
        period_totals(dated_postings(ledger), freq),
        period_label(col("month_index"), freq),
    )


def parse_range(spark: SparkSession, range_expr: str) -> list[RangeItem]:
    """Parse a range expression into its distinct valid items. Raises ``ValueError`` if it has none."""
    request = spark.range(1, numPartitions=1).select(
        lit(range_expr).alias("range_expr")
    )
    items = [
        RangeItem(*row)
        for row in parse_valid_items(request).select(*RangeItem._fields).collect()
    ]
    if not items:
        raise ValueError(
            f"range {range_expr!r} has no valid item; write items like 2017Q1, 2017M01-2018M03"
        )
    return list(dict.fromkeys(items))


def build_range_reports(ledger: DataFrame, items: Sequence[RangeItem]) -> DataFrame:
    """Build one report per window of ``items``. A posting counts once in every window that covers it.

    Only months covered by a window are read, and each month's windows come from an array lookup instead of one
    predicate per window. When many windows overlap, postings are pre-aggregated by month, which adds a second,
    smaller shuffle but avoids exploding each posting into every window.
    """
    boundaries = sorted(
        {bound for item in items for bound in (item.lo_month, item.hi_month + 1)}
    )
    # Single-period windows are keyed by frequency; their label is derived from the month later.
    window_keys = [
        item.label if item.form != EACH and ".." in item.label else item.freq
        for item in items
    ]
    windows_by_segment = [
        sorted(
            {
                key
                for key, item in zip(window_keys, items)
                if item.lo_month <= start <= item.hi_month
            }
        )
        for start in boundaries
    ]
    segment_by_month = [
        index
        for index, (start, end) in enumerate(pairwise(boundaries))
        for _ in range(start, end)
    ]

    postings = with_amount(
        filter_by_spans(ledger, [(item.lo_month, item.hi_month) for item in items])
    )
    if max(map(len, windows_by_segment)) > _SMALL_WINDOW_COUNT:
        postings = account_totals(postings, "month_index").withColumnRenamed(
            "exact_total", "amount"
        )
    month = col("month_index")
    window = col("window")
    segment = get(_array_literal(segment_by_month, "int"), month - boundaries[0])
    windows = get(_array_literal(windows_by_segment, "array<string>"), segment)
    period = when(
        window.isin(*MONTHS_PER_PERIOD), period_label(month, window)
    ).otherwise(window)
    postings = postings.withColumn("window", explode(windows))
    return _to_report_lines(
        account_totals(postings, period.alias("period")), col("period")
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal via JSON, which takes one JVM call where ``lit`` takes one per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _to_report_lines(totals: DataFrame, period: Column) -> DataFrame:
    return totals.select(
        period.alias("period"),
        *ACCOUNT_KEYS,
        format_total("exact_total").alias("total"),
    )
