"""Analytics and ML queries. "Last month" and "last quarter" are the latest complete periods at ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.models.anomalies import score_anomalies
from tallybook.models.balance_types import suggest_balance_types
from tallybook.models.date_repair import propose_months
from tallybook.models.distributors import segment_by_activity, score_dormancy
from tallybook.models.forecast import forecast_totals
from tallybook.operators import estimates, hierarchy
from tallybook.plans.workspace import (
    AS_OF,
    LEDGER_START_DATE,
    read_ledger_table,
    read_table,
)


def distributor_top_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each distributor's root ancestor in the hierarchy, flagging broken parent links and cycles."""
    return hierarchy.find_root_ancestors(read_table(spark, data_dir, "distributors"))


def distributor_group_balances(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up last quarter's totals through the distributor hierarchy."""
    distributors = read_table(spark, data_dir, "distributors")
    return hierarchy.rollup_group_totals(
        read_ledger_table(spark, data_dir), distributors, Period.before(as_of, QUARTER)
    )


def approx_active_distributors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct distributors per country for each month, each quarter and all history through last month."""
    return estimates.estimate_active_distributors(
        read_ledger_table(spark, data_dir), Period.before(as_of, MONTH)
    )


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate percentiles of last month's closing balances per country and balance type."""
    return estimates.estimate_balance_quantiles(
        read_ledger_table(spark, data_dir), Period.before(as_of, MONTH)
    )


def approx_heavy_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: distributors that account for a large share of each quarter's postings."""
    return estimates.find_frequent_distributors(read_ledger_table(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of last quarter's postings, stratified by country and balance type."""
    return estimates.stratified_sample(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER), seed=seed
    )


def forecast_month_totals(
    spark: SparkSession,
    data_dir: str,
    since: date = LEDGER_START_DATE,
    as_of: date = AS_OF,
    horizon: int = 4,
) -> DataFrame:
    """Forecast the ``horizon`` months through last month from earlier months, and return forecasts with actuals."""
    training_range = Period.containing(since, MONTH), Period.before(
        as_of, MONTH
    ).shifted(-horizon)
    return forecast_totals(read_ledger_table(spark, data_dir), *training_range, horizon)


def dormancy_prediction(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict which active distributors would have no postings last quarter, using earlier data."""
    return score_dormancy(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER)
    )


def distributor_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group distributors into five segments by posting activity in the twelve months through last month."""
    last_month = Period.before(as_of, MONTH)
    return segment_by_activity(
        read_ledger_table(spark, data_dir), last_month.shifted(-11), last_month
    )


def suggest_balance_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Suggest missing balance types, and evaluate the suggestions on postings loaded since the start of last quarter."""
    return suggest_balance_types(
        read_ledger_table(spark, data_dir), Period.before(as_of, QUARTER).first_day
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting by its deviation from the account's typical amounts, timing and memos."""
    return score_anomalies(read_ledger_table(spark, data_dir))


def repair_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a month for each undated posting from its raw date string, neighbouring postings and load time."""
    return propose_months(read_ledger_table(spark, data_dir))
