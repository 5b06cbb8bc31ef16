"""Account balances over time. Unparseable amounts are treated as zero.

Postings are aggregated by day or month before any window function is applied, so an account's window partition is
bounded by the number of days or months, regardless of how many postings it has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import MONTH, Period, period_label, year_of
from tallybook.operators.postings import dated_postings
from tallybook.operators.totals import monthly_movements

# Maps each age band to its maximum age in days (inclusive), in ascending order.
AGE_BANDS = {
    "days_0_30": 30,
    "days_31_90": 90,
    "days_91_365": 365,
    "days_over_365": None,
}


def _account_window(order_col: str) -> WindowSpec:
    return Window.partitionBy(*ACCOUNT_KEYS).orderBy(order_col)


def running_balances(ledger: DataFrame) -> DataFrame:
    """Return ``movement``, ``year_to_date`` and ``closing`` for every month in which an account has a posting."""
    month = col("month_index")
    ytd_window = Window.partitionBy(*ACCOUNT_KEYS, year_of(month)).orderBy(month)
    return monthly_movements(dated_postings(ledger)).select(
        *ACCOUNT_KEYS,
        period_label(month, MONTH).alias("period"),
        "movement",
        F.sum("movement").over(ytd_window).alias("year_to_date"),
        F.sum("movement").over(_account_window("month_index")).alias("closing"),
    )


def trailing_totals(ledger: DataFrame, months: int = 12) -> DataFrame:
    """Return the rolling total over the last ``months`` months for every month in which an account has a posting."""
    trailing_window = _account_window("month_index").rangeBetween(1 - months, 0)
    return monthly_movements(dated_postings(ledger)).select(
        *ACCOUNT_KEYS,
        period_label(col("month_index"), MONTH).alias("period"),
        F.sum("movement").over(trailing_window).alias("trailing_total"),
        count("*").over(trailing_window).cast("int").alias("active_months"),
    )


def month_end_balances(ledger: DataFrame, first: Period, last: Period) -> DataFrame:
    """Return each account's month-end ``closing`` balance from ``first`` to ``last``, forward-filling inactive months.

    An account's rows start at its first posting. ``last_active`` is the month of its latest posting as of each row.
    """
    month = col("month_index")
    month_window = _account_window("from_month")
    intervals = (
        dated_postings(ledger, last_month=last.last_month)
        .groupBy(
            *ACCOUNT_KEYS, greatest(month, lit(first.first_month)).alias("from_month")
        )
        .agg(sum_or_zero("amount").alias("movement"), F.max(month).alias("last_active"))
        .withColumns(
            {
                "closing": F.sum("movement").over(month_window),
                "to_month": lead("from_month", 1, last.last_month + 1).over(
                    month_window
                )
                - 1,
                "last_active": period_label(col("last_active"), MONTH),
            }
        )
    )
    monthly_balances = intervals.withColumn(
        "month_index", explode(sequence("from_month", "to_month"))
    )
    return monthly_balances.select(
        period_label(month, MONTH).alias("period"),
        *ACCOUNT_KEYS,
        "closing",
        "last_active",
    )


def roll_forward(ledger: DataFrame, period: Period) -> DataFrame:
    """Return each account's ``opening`` balance, ``credits``, ``debits`` and ``closing`` balance for ``period``."""
    in_period = col("month_index") >= period.first_month
    amount = col("amount")
    return (
        dated_postings(ledger, last_month=period.last_month)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            sum_or_zero(amount, ~in_period).alias("opening"),
            sum_or_zero(amount, in_period & (amount > 0)).alias("credits"),
            sum_or_zero(amount, in_period & (amount < 0)).alias("debits"),
            count_if(in_period).alias("row_count"),
        )
        .select(
            *ACCOUNT_KEYS,
            "opening",
            "credits",
            "debits",
            (col("opening") + col("credits") + col("debits")).alias("closing"),
            "row_count",
        )
    )


def _build_balance_intervals(postings: DataFrame, last_day: date) -> DataFrame:
    """Return each account's end-of-day ``balance`` values with their validity range, ``first_day`` to ``last_day``."""
    day_window = _account_window("first_day")
    return (
        postings.groupBy(*ACCOUNT_KEYS, col("trx_date").alias("first_day"))
        .agg(sum_or_zero("amount").alias("movement"))
        .withColumns(
            {
                "balance": F.sum("movement").over(day_window),
                "last_day": coalesce(
                    date_sub(lead("first_day").over(day_window), 1), lit(last_day)
                ),
            }
        )
    )


def daily_balance_summary(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the sum, average, minimum and maximum of each account's end-of-day balances over all of ``period``."""
    start = lit(period.first_day)
    postings = dated_postings(ledger, last_month=period.last_month)
    interval_days = datediff("last_day", "first_day") + 1
    balance_days = F.sum(col("balance") * interval_days)
    # An account opened mid-period has a zero balance before its first posting.
    initial_balance = when(F.min("first_day") > start, 0)
    return (
        _build_balance_intervals(
            postings.withColumn("trx_date", greatest("trx_date", start)),
            period.last_day,
        )
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            balance_days.alias("balance_days"),
            (
                balance_days.cast("double")
                / ((period.last_day - period.first_day).days + 1)
            ).alias("average_balance"),
            least(F.min("balance"), initial_balance).alias("lowest"),
            greatest(F.max("balance"), initial_balance).alias("highest"),
        )
    )


def find_negative_balance_intervals(ledger: DataFrame, through: Period) -> DataFrame:
    """Return each account's maximal runs of consecutive days with a negative balance, up to the end of ``through``."""
    intervals = _build_balance_intervals(
        dated_postings(ledger, last_month=through.last_month), through.last_day
    )
    # Gaps and islands: consecutive negative intervals share the same running count of non-negative intervals.
    island_id = count_if(col("balance") >= 0).over(_account_window("first_day"))
    return (
        intervals.withColumn("spell", island_id)
        .filter(col("balance") < 0)
        .groupBy(*ACCOUNT_KEYS, "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.min("balance").alias("lowest"),
        )
        .withColumn("ongoing", col("last_day") == lit(through.last_day))
        .drop("spell")
    )


def aged_balances(ledger: DataFrame, period: Period) -> DataFrame:
    """Split each positive balance at the end of ``period`` by the age of its outstanding credits.

    Debits offset the oldest credits first (FIFO), so the balance consists of the most recent credits.
    This requires only the credit totals per band, not the order of the postings.
    """
    age = datediff(lit(period.last_day), "trx_date")
    amount = col("amount")
    closing = col("closing")
    max_ages = {band: days for band, days in AGE_BANDS.items() if days is not None}
    credits = (
        sum_or_zero(amount, (amount > 0) & (age <= days)).alias(band)
        for band, days in max_ages.items()
    )
    totals = (
        dated_postings(ledger, last_month=period.last_month)
        .groupBy(*ACCOUNT_KEYS)
        .agg(sum_or_zero(amount).alias("closing"), *credits)
        .filter(closing > 0)
    )
    cumulative = [lit(0), *(least(band, closing) for band in max_ages), closing]
    band_cols = (
        (upper - lower).alias(band)
        for band, lower, upper in zip(AGE_BANDS, cumulative, cumulative[1:])
    )
    return totals.select(*ACCOUNT_KEYS, closing, *band_cols)


def find_dormant_accounts(
    ledger: DataFrame, through: Period, inactive_months: int = 12
) -> DataFrame:
    """Return accounts with a nonzero balance at the end of ``through`` and no postings for ``inactive_months``."""
    cutoff_date = Period(MONTH, through.last_month - inactive_months + 1).first_day
    return (
        dated_postings(ledger, last_month=through.last_month)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            sum_or_zero("amount").alias("closing"), F.max("trx_date").alias("last_date")
        )
        .filter((col("closing") != 0) & (col("last_date") < lit(cutoff_date)))
        .withColumn("idle_days", datediff(lit(through.last_day), "last_date"))
    )
