"""Account balance queries. "Last month" and "last quarter" are the latest complete periods at ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.operators import balances, comparisons
from tallybook.plans.workspace import AS_OF, read_ledger_table, resolve_output_dir
from tallybook.sinks.tables import replace_table


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's movement, year-to-date total and cumulative balance for every month with postings."""
    return balances.running_balances(read_ledger_table(spark, data_dir))


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's rolling twelve-month total for every month with postings."""
    return balances.trailing_totals(read_ledger_table(spark, data_dir), months=12)


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write a table of every account's month-end balances for the year to date."""
    last_month = Period.before(as_of, MONTH)
    january = Period.containing(last_month.first_day.replace(month=1), MONTH)
    snapshots = balances.month_end_balances(
        read_ledger_table(spark, data_dir), january, last_month
    )
    return replace_table(
        snapshots,
        f"{resolve_output_dir(spark, output_dir)}/snapshots",
        partition_by=["period"],
    )


def balance_roll_forward(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's opening balance, credits, debits and closing balance for last quarter."""
    return balances.roll_forward(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER)
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's average, minimum and maximum end-of-day balance for last quarter."""
    return balances.daily_balance_summary(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER)
    )


def balance_aging(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Split each positive balance at the end of last quarter into aging buckets by the age of its credits."""
    return balances.aged_balances(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER)
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the intervals of consecutive days, through last month, in which an account's balance was negative."""
    return balances.find_negative_balance_intervals(
        read_ledger_table(spark, data_dir), Period.before(as_of, MONTH)
    )


def dormant_balances(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find accounts with a nonzero balance and no postings in the twelve months through last month."""
    return balances.find_dormant_accounts(
        read_ledger_table(spark, data_dir), Period.before(as_of, MONTH)
    )


def period_comparison(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each account's total for last month with the previous month and the same month a year earlier."""
    return comparisons.compare_months(
        read_ledger_table(spark, data_dir), Period.before(as_of, MONTH)
    )


def quarterly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each year's quarterly totals into four columns and add the annual total."""
    return comparisons.pivot_quarterly_totals(read_ledger_table(spark, data_dir))


def report_subtotals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return last quarter's report with subtotals per balance type and country, and a grand total."""
    return comparisons.compute_subtotals(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER)
    )


def top_distributors(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the distributors with the highest totals per quarter, country and balance type."""
    return comparisons.rank_top_distributors(read_ledger_table(spark, data_dir), top_n)
