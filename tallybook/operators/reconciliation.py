"""Reconcile reports against the ledger and find lines that need restating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, to_date, when

from tallybook.columns import ACCOUNT_KEYS, BALANCE_TYPE, COUNTRY
from tallybook.functions.money import coalesce_zero, sum_or_zero, round_to_cents
from tallybook.functions.periods import (
    MONTH,
    QUARTER,
    Period,
    month_index,
    period_start,
)
from tallybook.operators.postings import to_postings, dated_postings
from tallybook.operators.totals import with_period_label

# Number of days a month stays open after month end. Its report is published when this grace period expires.
GRACE_DAYS = 5


def open_month(timestamp: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """Return the index of the earliest month that is still open at ``timestamp``."""
    return month_index(date_sub(to_date(timestamp), grace_days))


def compute_control_totals(ledger: DataFrame, period: Period) -> DataFrame:
    """Compute counts and sums for the rows ``before``, ``inside`` and ``after`` ``period``, and for ``undated`` rows.

    Every row falls in exactly one bucket, so the reported and excluded rows add up to the ledger.
    """
    month = col("month_index")
    amount = col("amount")
    bucket = (
        when(month.isNull(), "undated")
        .when(month < period.first_month, "before")
        .when(month <= period.last_month, "inside")
        .otherwise("after")
    )
    return (
        to_postings(ledger)
        .groupBy(COUNTRY, BALANCE_TYPE, bucket.alias("bucket"))
        .agg(
            count("*").alias("row_count"),
            count_if(amount.isNull()).alias("null_amounts"),
            sum_or_zero(amount, amount > 0).alias("credits"),
            sum_or_zero(amount, amount < 0).alias("debits"),
        )
    )


def find_rounding_differences(ledger: DataFrame) -> DataFrame:
    """Return lines where the rounded quarterly total differs from the sum of the rounded monthly totals."""
    month = col("month_index")
    first, second, third = (col(f"month_{n}") for n in range(3))
    totals = (
        dated_postings(ledger)
        .withColumns(
            {"month_in_quarter": month % 3, "month_index": period_start(month, QUARTER)}
        )
        .groupBy("month_index", *ACCOUNT_KEYS)
        .agg(
            *(
                sum_or_zero("amount", col("month_in_quarter") == n).alias(f"month_{n}")
                for n in range(3)
            )
        )
        .select(
            "month_index",
            *ACCOUNT_KEYS,
            round_to_cents(first + second + third).alias("quarter_total"),
            (
                round_to_cents(first) + round_to_cents(second) + round_to_cents(third)
            ).alias("months_total"),
        )
        .withColumn("difference", col("quarter_total") - col("months_total"))
    )
    return with_period_label(totals.filter(col("difference") != 0), QUARTER)


def find_late_arrivals(ledger: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return monthly report lines affected by late-arriving postings, i.e. those loaded after publication.

    ``published_total`` is null if the line was absent from the published report.
    """
    is_late = col("late")
    totals = (
        dated_postings(ledger)
        .withColumn("late", open_month("loaded_at", grace_days) > col("month_index"))
        .groupBy("month_index", *ACCOUNT_KEYS)
        .agg(
            F.sum(when(~is_late, coalesce_zero("amount"))).alias("published_total"),
            count_if(is_late).alias("late_rows"),
            sum_or_zero("amount", is_late).alias("late_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("late_rows") > 0)
        .select(
            "month_index",
            *ACCOUNT_KEYS,
            "published_total",
            "late_rows",
            "late_sum",
            (coalesce_zero("published_total") + col("late_sum")).alias("final_total"),
            "last_loaded_at",
        )
    )
    return with_period_label(totals, MONTH)
