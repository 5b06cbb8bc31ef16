"""Reconciliation and data quality queries for assessing report accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.operators import quality, reconciliation, repairs
from tallybook.operators.reversals import match_reversals
from tallybook.operators.switchover import compare_date_rules
from tallybook.plans.workspace import (
    AS_OF,
    LEDGER_START_DATE,
    read_ledger_table,
    read_table,
)


def report_control_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile last quarter's report and its excluded rows against the full ledger."""
    return reconciliation.compute_control_totals(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER)
    )


def quarter_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarterly report lines that differ from the sum of their monthly lines due to rounding."""
    return reconciliation.find_rounding_differences(read_ledger_table(spark, data_dir))


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly report lines that need restating because rows arrived after publication."""
    return reconciliation.find_late_arrivals(read_ledger_table(spark, data_dir))


def ledger_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late postings and those with invalid dates, amounts or keys, per load month and country."""
    return quality.profile_data_quality(read_ledger_table(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate posting IDs and the amounts that reports double-count as a result."""
    return quality.find_duplicate_ids(read_ledger_table(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pairs of equal and opposite postings on the same account."""
    return match_reversals(read_ledger_table(spark, data_dir))


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that do not match the master tables, with the affected amounts."""
    master_tables = (
        read_table(spark, data_dir, name) for name in ("distributors", "balance_types")
    )
    return quality.find_mismatched_accounts(
        read_ledger_table(spark, data_dir), *master_tables
    )


def missing_months(
    spark: SparkSession,
    data_dir: str,
    since: date = LEDGER_START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find gaps of consecutive months with no postings for a country and balance type."""
    month_range = Period.containing(since, MONTH), Period.before(as_of, MONTH)
    return quality.find_missing_months(read_ledger_table(spark, data_dir), *month_range)


def unusual_month_totals(
    spark: SparkSession,
    data_dir: str,
    since: date = LEDGER_START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find monthly report lines that are outliers relative to the account's typical monthly total."""
    month_range = Period.containing(since, MONTH), Period.before(as_of, MONTH)
    return quality.find_outlier_months(read_ledger_table(spark, data_dir), *month_range)


def repair_unreadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a value for each amount that reports exclude because of its separators or sign format."""
    return repairs.propose_amounts(read_ledger_table(spark, data_dir))


def misspelt_country_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts split by a lowercase or padded country value, with the result of merging them."""
    return repairs.find_malformed_countries(read_ledger_table(spark, data_dir))


def switchover_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly report lines that change when migrating from the legacy job, which did not validate dates."""
    return compare_date_rules(read_ledger_table(spark, data_dir))
