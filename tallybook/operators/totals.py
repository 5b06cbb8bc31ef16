"""Exact totals per account. Each is a single aggregation, with map-side partial sums before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.money import format_total, sum_or_zero
from tallybook.functions.periods import MONTH, QUARTER, period_label, period_start
from tallybook.operators.postings import filter_by_month_range, with_amount


def account_totals(postings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``row_count`` and ``exact_total`` per ``group_cols`` and account. The total is null if no amount parses."""
    return postings.groupBy(*group_cols, *ACCOUNT_KEYS).agg(
        count("*").alias("row_count"), F.sum("amount").alias("exact_total")
    )


def period_totals(postings: DataFrame, freq: str) -> DataFrame:
    """Return account totals per month or quarter. ``month_index`` is the first month of the period."""
    return account_totals(
        postings, period_start(col("month_index"), freq).alias("month_index")
    )


def monthly_movements(postings: DataFrame) -> DataFrame:
    """Return each account's net ``movement`` for every month with postings. Unparseable amounts count as zero."""
    return postings.groupBy(*ACCOUNT_KEYS, "month_index").agg(
        sum_or_zero("amount").alias("movement")
    )


def with_period_label(totals: DataFrame, freq: str) -> DataFrame:
    """Replace ``month_index`` with a ``period`` label as the first column."""
    other_cols = [name for name in totals.columns if name != "month_index"]
    return totals.select(
        period_label(col("month_index"), freq).alias("period"), *other_cols
    )


def balance_totals(ledger: DataFrame) -> DataFrame:
    """Return exact and report-formatted totals per account for the whole ledger, including undated rows."""
    return account_totals(with_amount(ledger)).withColumn(
        "total", format_total("exact_total")
    )


def distinct_periods(ledger: DataFrame) -> DataFrame:
    """Return the months and quarters that have postings, with their row counts. Gaps are not filled."""
    month_counts = filter_by_month_range(ledger).groupBy("month_index").count()
    return (
        month_counts.withColumn("freq", explode(lit([MONTH, QUARTER])))
        .groupBy("freq", period_label(col("month_index"), col("freq")).alias("period"))
        .agg(F.sum("count").alias("row_count"))
    )
