"""Ledger data quality checks: invalid values, duplicates, unknown keys, gaps and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    struct,
    to_date,
    transform,
)

from tallybook.columns import (
    ACCOUNT_KEYS,
    BALANCE_TYPE,
    COUNTRY,
    DISTRIBUTOR,
    LEDGER_COLUMNS,
)
from tallybook.functions.money import coalesce_zero, sum_or_zero
from tallybook.functions.periods import MONTH, Period, month_index, period_label
from tallybook.operators.postings import (
    to_postings,
    dated_postings,
    filter_by_month_range,
    with_amount,
)
from tallybook.operators.totals import account_totals, monthly_movements


def profile_data_quality(ledger: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count the rows that fail each quality check, per load month and country. A row may fail several checks."""
    delay_days = datediff(to_date("loaded_at"), "trx_date")
    checks = {
        "undated": isnull("trx_date"),
        "missing_amount": isnull("bal_amt"),
        "bad_amount": isnotnull("bal_amt") & isnull("amount"),
        "missing_key": isnull(DISTRIBUTOR) | isnull(BALANCE_TYPE),
        "future_dated": delay_days < 0,
        "late": delay_days > late_after_days,
    }
    profile = (
        to_postings(ledger)
        .groupBy(month_index("loaded_at").alias("load_month"), COUNTRY)
        .agg(
            F.count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
            count_distinct(DISTRIBUTOR).alias("distributor_count"),
        )
    )
    return profile.withColumn("load_month", period_label(col("load_month"), MONTH))


def find_duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Return duplicated ``trx_id`` values, with the ``excess_amount`` that exact duplicates add to reports.

    ``variants`` counts the distinct postings that share an id, comparing the raw ledger columns.
    """
    variants = (
        ledger.filter(col("trx_id").isNotNull())
        .groupBy("trx_id", *LEDGER_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    copies = col("copies")
    return (
        with_amount(variants)
        .groupBy("trx_id")
        .agg(
            F.sum(copies).alias("copies"),
            F.count("*").alias("variants"),
            sum_or_zero(col("amount") * (copies - 1), copies > 1).alias(
                "excess_amount"
            ),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .filter(copies > 1)
    )


def find_mismatched_accounts(
    ledger: DataFrame, distributors: DataFrame, balance_types: DataFrame
) -> DataFrame:
    """Return accounts with an unknown distributor or balance type, or outside the distributor's home country."""
    home_country = col("home_cntry_cd")
    flags = {
        "unknown_distributor": isnull("_listed_distributor"),
        "unknown_type": isnull("_listed_type"),
        "other_country": home_country.isNotNull()
        & ~home_country.eqNullSafe(col(COUNTRY)),
    }
    return (
        account_totals(with_amount(ledger))
        .join(
            balance_types.select(BALANCE_TYPE, lit(True).alias("_listed_type")),
            BALANCE_TYPE,
            "left",
        )
        .join(
            distributors.select(
                DISTRIBUTOR, home_country, lit(True).alias("_listed_distributor")
            ),
            DISTRIBUTOR,
            "left",
        )
        .withColumns(flags)
        .filter(greatest(*flags))
        .select(
            *ACCOUNT_KEYS,
            *flags,
            "row_count",
            coalesce_zero("exact_total").alias("exact_total"),
        )
    )


def find_missing_months(
    ledger: DataFrame, first_period: Period, last_period: Period
) -> DataFrame:
    """Return ranges of months with no rows for a country and balance type seen earlier in the given periods."""
    month_window = Window.partitionBy(COUNTRY, BALANCE_TYPE).orderBy("month_index")
    gap_start = col("month_index") + 1
    gap_end = col("next_month") - 1
    return (
        filter_by_month_range(ledger, first_period.first_month, last_period.last_month)
        .select(COUNTRY, BALANCE_TYPE, "month_index")
        .distinct()
        .withColumn(
            "next_month",
            lead("month_index", 1, last_period.last_month + 1).over(month_window),
        )
        .filter(gap_start <= gap_end)
        .select(
            COUNTRY,
            BALANCE_TYPE,
            period_label(gap_start, MONTH).alias("first_month"),
            period_label(gap_end, MONTH).alias("last_month"),
            (gap_end - gap_start + 1).alias("month_count"),
            (gap_end == last_period.last_month).alias("ongoing"),
        )
    )


def find_outlier_months(
    ledger: DataFrame,
    first_period: Period,
    last_period: Period,
    mad_threshold: int = 10,
    min_months: int = 12,
) -> DataFrame:
    """Return monthly totals more than ``mad_threshold`` median absolute deviations (MAD) from the account's median.

    Medians are kept doubled, as the sum of the two middle values, so the comparison is exact and needs no division.
    """
    # The collected list is bounded: at most one entry per account for each month in the range.
    accounts = (
        monthly_movements(
            dated_postings(ledger, first_period.first_month, last_period.last_month)
        )
        .groupBy(*ACCOUNT_KEYS)
        .agg(collect_list(struct("month_index", "movement")).alias("months"))
        .filter(size("months") >= min_months)
        .withColumn("median_x2", _doubled_median(col("months.movement")))
    )

    def abs_deviation_x2(total: Column) -> Column:
        return F.abs(total * 2 - col("median_x2"))

    mad_x4 = col("spread_x4")
    return (
        accounts.withColumn(
            "spread_x4", _doubled_median(transform("months.movement", abs_deviation_x2))
        )
        .select(*ACCOUNT_KEYS, "median_x2", mad_x4, inline("months"))
        .filter(
            abs_deviation_x2(col("movement")) * 2
            > nullif(mad_x4, lit(0)) * mad_threshold
        )
        .select(
            *ACCOUNT_KEYS,
            period_label(col("month_index"), MONTH).alias("period"),
            col("movement").alias("exact_total"),
            (col("median_x2").cast("double") / 2).alias("median_total"),
            (mad_x4.cast("double") / 4).alias("spread"),
        )
    )


def _doubled_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    count = size(values)
    return get(sorted_values, shiftright(count - 1, 1)) + get(
        sorted_values, shiftright(count, 1)
    )
