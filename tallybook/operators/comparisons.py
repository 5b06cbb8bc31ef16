"""Period-over-period comparisons, subtotals and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    row_number,
    try_divide,
    when,
    year,
)

from tallybook.columns import ACCOUNT_KEYS, BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.money import format_total, coalesce_zero, round_to_cents
from tallybook.functions.periods import QUARTER, Period
from tallybook.operators.postings import (
    dated_postings,
    filter_by_month_range,
    with_amount,
)
from tallybook.operators.totals import account_totals, period_totals, with_period_label


def compare_months(ledger: DataFrame, month: Period) -> DataFrame:
    """Return each account's total for ``month`` with its month-over-month and year-over-year changes.

    A month without postings has a null total, which is treated as zero when computing the changes.
    """
    months = {
        "this_month": month,
        "prior_month": month.shifted(-1),
        "year_ago": month.shifted(-12),
    }
    index = col("month_index")
    postings = filter_by_month_range(
        ledger, months["year_ago"].first_month, month.last_month
    )
    totals = (
        with_amount(
            postings.filter(
                index.isin([period.first_month for period in months.values()])
            )
        )
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            *(
                F.sum(when(index == p.first_month, coalesce_zero("amount"))).alias(name)
                for name, p in months.items()
            )
        )
    )
    year_change = coalesce_zero("this_month") - coalesce_zero("year_ago")
    return totals.withColumns(
        {
            "month_change": coalesce_zero("this_month") - coalesce_zero("prior_month"),
            "year_change": year_change,
            "year_change_ratio": try_divide(
                year_change.cast("double"), F.abs("year_ago").cast("double")
            ),
        }
    )


def pivot_quarterly_totals(ledger: DataFrame) -> DataFrame:
    """Pivot quarterly totals to one row per account and year. ``year_total`` is summed from unrounded amounts."""
    quarter = F.quarter("trx_date")
    quarter_cols = (
        round_to_cents(F.sum(when(quarter == n, col("amount")))).alias(f"q{n}")
        for n in range(1, 5)
    )
    return (
        dated_postings(ledger)
        .groupBy(year("trx_date").alias("year"), *ACCOUNT_KEYS)
        .agg(*quarter_cols, round_to_cents(F.sum("amount")).alias("year_total"))
    )


def compute_subtotals(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the report for ``period`` with subtotals per country and balance type, per country, and a grand total.

    ``level`` distinguishes null keys produced by the rollup from null keys in the data.
    """
    level = (
        when(grouping(COUNTRY) == 1, "grand")
        .when(grouping(BALANCE_TYPE) == 1, "country")
        .when(grouping(DISTRIBUTOR) == 1, "type")
        .otherwise("account")
    )
    return (
        account_totals(dated_postings(ledger, period.first_month, period.last_month))
        .rollup(COUNTRY, BALANCE_TYPE, DISTRIBUTOR)
        .agg(
            level.alias("level"),
            count("*").alias("account_count"),
            F.sum("exact_total").alias("exact_total"),
        )
        .select(
            "level",
            *ACCOUNT_KEYS,
            "account_count",
            format_total("exact_total").alias("total"),
        )
    )


def rank_top_distributors(ledger: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` distributors by total per quarter, country and balance type. Ties go to the lower id."""
    postings = dated_postings(ledger.filter(col(DISTRIBUTOR).isNotNull()))
    rank_window = Window.partitionBy("month_index", COUNTRY, BALANCE_TYPE).orderBy(
        desc("exact_total"), DISTRIBUTOR
    )
    # Spark applies this limit in each task before the shuffle, which avoids a full sort of any group.
    top_distributors = (
        period_totals(postings, QUARTER)
        .filter(col("exact_total").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    return with_period_label(
        top_distributors.select(
            "month_index", COUNTRY, BALANCE_TYPE, "place", DISTRIBUTOR, "exact_total"
        ),
        QUARTER,
    )
