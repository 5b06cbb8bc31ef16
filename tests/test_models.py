"""Tests that evaluate the models on held-out data. The corrupted dates and injected outliers are synthetic."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, isnotnull, when, xxhash64

from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.models.anomalies import score_anomalies
from tallybook.models.balance_types import suggest_balance_types
from tallybook.models.date_repair import propose_months
from tallybook.models.distributors import segment_by_activity, score_dormancy
from tallybook.models.forecast import forecast_totals
from tallybook.operators.postings import with_periods
from tallybook.plans.insights import queries
from tallybook.plans.workspace import read_ledger_table
from tests.support import run_duckdb_query, to_multiset, posting, table

JANUARY_2016 = Period.containing(date(2016, 1, 1), MONTH)
JUNE_2018 = Period.containing(date(2018, 6, 1), MONTH)


def load_ledger_through_june(spark, data_dir):
    return (
        with_periods(read_ledger_table(spark, data_dir))
        .where(col("month") <= "2018M06")
        .drop("trx_date")
    )


def test_forecasts_beat_naive_baseline_without_data_leakage(spark, larger_dir):
    sql = "SELECT trx_iso_cntry_cd, bal_type_id, month, coalesce(sum(amount), 0) FROM postings GROUP BY ALL"
    monthly_totals = {row[:3]: row[3] for row in run_duckdb_query(larger_dir, sql)}
    rows = queries.forecast_month_totals(spark, larger_dir).collect()

    assert len(rows) >= 200
    assert all(row.actual == monthly_totals.get(tuple(row[:3]), 0) for row in rows)
    naive_error = sum(
        abs(row.actual - monthly_totals.get((*row[:2], "2018M06"), 0)) for row in rows
    )
    assert sum(abs(float(row.actual) - row.forecast) for row in rows) < 0.9 * float(
        naive_error
    )
    history_only_forecasts = forecast_totals(
        load_ledger_through_june(spark, larger_dir), JANUARY_2016, JUNE_2018
    ).collect()
    assert {row[:3]: row.forecast for row in history_only_forecasts} == pytest.approx(
        {row[:3]: row.forecast for row in rows}
    )


def test_forecasts_capture_seasonality_and_ignore_outlier_month(spark):
    rows = [
        posting(
            f"{month % 12 + 1}/1/{2016 + month // 12}",
            "10",
            country=None,
            bal_type_id=bal_type_id,
        )
        for month in range(30)
        for bal_type_id in ([1] if month < 7 else [1, 2])
        for _ in range(6 if month % 12 == 7 else 2)
    ]
    rows += [
        posting("6/2/2018", "1e12", country=None),
        posting(None, "1e12", country=None),
    ]
    forecasts = (
        forecast_totals(table(spark, "ledger", rows), JANUARY_2016, JUNE_2018)
        .orderBy("period")
        .collect()
    )
    assert [row.bal_type_id for row in forecasts] == [1] * 4
    assert forecasts[1].forecast > 2 * forecasts[0].forecast
    assert max(row.forecast for row in forecasts) < 100


def test_dormancy_scores_rank_dormant_distributors_first_without_data_leakage(
    spark, larger_dir
):
    scores = queries.dormancy_prediction(spark, larger_dir).toPandas()
    recently_active_sql = (
        "bool_or(month BETWEEN '2017M07' AND '2018M06') AND dist_id IS NOT NULL"
    )
    is_dormant_sql = "NOT bool_or(quarter = '2018Q3')"
    expected_labels = run_duckdb_query(
        larger_dir,
        f"SELECT dist_id, {is_dormant_sql} FROM postings GROUP BY ALL HAVING {recently_active_sql}",
    )
    assert to_multiset(zip(scores.dist_id, scores.went_quiet)) == to_multiset(
        expected_labels
    )
    assert scores.score.between(0, 1).all()

    dormant_count = scores.went_quiet.sum()
    active_count = (~scores.went_quiet).sum()
    roc_auc = (
        scores.score.rank()[scores.went_quiet].sum()
        - dormant_count * (dormant_count + 1) / 2
    ) / (dormant_count * active_count)
    assert roc_auc >= 0.85
    history_only_scores = score_dormancy(
        load_ledger_through_june(spark, larger_dir),
        Period.containing(date(2018, 7, 1), QUARTER),
    ).collect()
    assert {row.dist_id: row.score for row in history_only_scores} == pytest.approx(
        dict(zip(scores.dist_id, scores.score)), abs=1e-6
    )


def test_inactive_distributors_score_higher_than_active_distributors(spark):
    # Each distributor posts monthly up to its own last month. Some rows have null keys or an invalid date.
    last_months = {dist_id: 12 + dist_id % 30 for dist_id in range(240)}
    rows = [
        posting(
            f"{month % 12 + 1}/15/{2016 + month // 12}",
            None,
            dist_id=dist_id,
            country=None,
        )
        for dist_id, last_month in last_months.items()
        for month in range(last_month + 1)
    ]
    rows += [posting("8/1/2018", dist_id=None), posting("2018-08-01", dist_id=7)]
    scores = score_dormancy(
        table(spark, "ledger", rows), Period.containing(date(2018, 7, 1), QUARTER)
    ).collect()

    assert {row.dist_id: row.went_quiet for row in scores} == {
        d: m < 30 for d, m in last_months.items() if m >= 18
    }
    inactive_scores = [row.score for row in scores if last_months[row.dist_id] < 29]
    assert (
        min(inactive_scores)
        > 0.5
        > max(row.score for row in scores if not row.went_quiet)
    )


def test_dormancy_score_defaults_to_one_half_without_training_data(spark):
    ledger_df = table(
        spark, "ledger", [posting("6/30/2018"), posting("6/30/2018", dist_id=None)]
    )
    assert to_multiset(
        score_dormancy(ledger_df, Period.containing(date(2018, 7, 1), QUARTER))
    ) == to_multiset([(1, True, 0.5)])


def test_segments_are_compact_and_ordered_by_activity(spark, larger_dir):
    segments = (
        queries.distributor_segments(spark, larger_dir)
        .toPandas()
        .sort_values("dist_id")
    )
    totals_sql = "coalesce(sum(amount) FILTER (amount > 0), 0), coalesce(-sum(amount) FILTER (amount < 0), 0)"
    year_filter_sql = "month BETWEEN '2017M11' AND '2018M10' AND dist_id IS NOT NULL"
    expected_totals = run_duckdb_query(
        larger_dir,
        f"SELECT dist_id, count(*), {totals_sql} FROM postings WHERE {year_filter_sql} GROUP BY ALL",
    )
    features = segments[["log_rows", "log_credits", "log_debits"]].to_numpy()
    assert features == pytest.approx(
        np.log1p(np.array(sorted(expected_totals), float)[:, 1:])
    )

    centroids = (
        pd.DataFrame(features).groupby(segments.segment.to_numpy()).mean().to_numpy()
    )
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_recovers_synthetic_clusters(spark):
    rows = [
        posting("1/1/2017", amount, dist_id=100 * level + n, country=None)
        for level in range(5)
        for n in range(20)
        for amount in (str(100**level * (10 + n % 3)), "-1", "N/A")
    ]
    rows += [
        posting("1/1/2017", "1e20", dist_id=None),
        posting(None, "1e20", dist_id=0),
    ]
    segments = segment_by_activity(
        table(spark, "ledger", rows), JANUARY_2016, JUNE_2018
    ).collect()
    assert len(segments) == 100
    assert all(row.segment == row.dist_id // 100 for row in segments)


def test_distributors_with_identical_features_share_one_segment(spark):
    ledger_df = table(
        spark,
        "ledger",
        [posting("1/1/2017", None, dist_id=dist_id) for dist_id in (1, 2)],
    )
    assert [
        row.segment
        for row in segment_by_activity(ledger_df, JANUARY_2016, JUNE_2018).collect()
    ] == [0, 0]


def test_suggested_types_beat_majority_class_baseline_on_recent_postings(
    spark, larger_dir
):
    suggestions_df = queries.suggest_balance_type(spark, larger_dir)
    role_sql = "CASE WHEN bal_type_id IS NULL THEN 'fill' ELSE 'test' END"
    non_training_filter_sql = "bal_type_id IS NULL OR loaded_at >= '2018-07-01'"
    expected = run_duckdb_query(
        larger_dir,
        f"SELECT trx_id, bal_amt, bal_type_id, {role_sql} FROM ledger WHERE {non_training_filter_sql}",
    )
    assert to_multiset(suggestions_df.drop("suggested_type_id")) == to_multiset(
        expected
    )
    test_set = suggestions_df.where(col("role") == "test").toPandas()
    majority_class_share = test_set.bal_type_id.value_counts(normalize=True).max()
    assert (
        test_set.suggested_type_id == test_set.bal_type_id
    ).mean() >= majority_class_share + 0.3


def test_suggestions_ignore_existing_label_and_handle_null_features(spark):
    recent_load_time = datetime(2018, 8, 1)
    training_rows = [posting(None, "-3.5", bal_type_id=5, memo="Fee #1")] * 3 + [
        posting(None, "9", memo="order")
    ] * 4
    inference_rows = [
        posting(
            None,
            "9000",
            trx_id=1,
            bal_type_id=1,
            memo="fee #22",
            loaded_at=recent_load_time,
        ),
        posting(None, None, trx_id=2, country=None, dist_id=None, bal_type_id=None),
    ]
    suggestions_df = suggest_balance_types(
        table(spark, "ledger", training_rows + inference_rows), date(2018, 7, 1)
    )
    assert to_multiset(
        suggestions_df.select("trx_id", "role", "suggested_type_id")
    ) == to_multiset([(1, "test", 5), (2, "fill", 1)])
    untrained_df = suggest_balance_types(
        table(spark, "ledger", inference_rows), date(2018, 7, 1)
    )
    assert [row.suggested_type_id for row in untrained_df.collect()] == [None, None]


def test_injected_outliers_score_highest_with_correct_reason(spark):
    rng = random.Random(11)

    def make_posting(
        dist_id: int, trx_id=None, scale=1, delay_days=0, memo=None
    ) -> tuple:
        day = datetime(2018, 1, 1) + timedelta(days=rng.randrange(300))
        return posting(
            f"{day.month}/{day.day}/{day.year}",
            f"{10**dist_id * scale * rng.uniform(0.7, 1.4):.2f}",
            trx_id=trx_id,
            dist_id=dist_id,
            memo=memo or f"order #{rng.randrange(999)}",
            loaded_at=day + timedelta(days=delay_days + rng.randrange(2)),
        )

    rows = [make_posting(dist_id) for dist_id in (1, 2, 3) for _ in range(300)]
    # The first outlier's amount would be within the normal range for distributor 3.
    rows += [
        make_posting(1, 1, scale=100),
        make_posting(2, 2, delay_days=200),
        make_posting(3, 3, memo="write off"),
    ]
    rows += [posting(None, None, country=None, dist_id=None, bal_type_id=None)]
    scored_rows = (
        score_anomalies(table(spark, "ledger", rows)).orderBy(desc("score")).collect()
    )

    assert len(scored_rows) == len(rows)
    assert all(row.score >= 0 for row in scored_rows)
    assert {row.trx_id: row.main_reason for row in scored_rows[:3]} == {
        1: "amount",
        2: "timing",
        3: "memo",
    }


def test_propose_months_recovers_months_of_masked_dates(
    spark, larger_dir, many_small_partitions
):
    ledger_df = with_periods(read_ledger_table(spark, larger_dir)).where(
        isnotnull("month") & isnotnull("trx_id")
    )
    is_held_out = xxhash64("trx_id") % 5 == 0
    true_months = dict(ledger_df.where(is_held_out).select("trx_id", "month").collect())
    proposals = propose_months(
        ledger_df.withColumn("trx_dt", when(~is_held_out, col("trx_dt")))
    ).collect()
    assert len(proposals) == ledger_df.where(is_held_out).count()
    assert (
        np.mean([row.proposed_month == true_months[row.trx_id] for row in proposals])
        >= 0.98
    )


def test_propose_months_applies_each_imputation_strategy(spark, many_small_partitions):
    loaded_at = datetime(2018, 9, 20)
    valid_dates = {0: "3/1/2018", 100: "3/31/2018", 200: "6/1/2018"}
    expected = {
        1: ("2018-09-05", "2018M09", "text", 2),
        2: ("25/3/2018", "2018M03", "text", 2),
        3: ("05-Mar-18", "2018M03", "text", 2),
        4: ("posted 3/5/99", "2018M03", "neighbours", 1),
        **dict.fromkeys(range(5, 100), ("2/30/2018", "2018M03", "neighbours", 1)),
        101: ("3/5/99", "1999M03", "text", 1),
        102: (None, "2018M03", "nearest", 1),
        199: ("N/A", "2018M06", "nearest", 1),
        None: ("", "2018M09", "arrival", 1),
    }
    raw_dates = valid_dates | {trx_id: case[0] for trx_id, case in expected.items()}
    ledger_df = table(
        spark,
        "ledger",
        [
            posting(raw_date, trx_id=trx_id, loaded_at=loaded_at)
            for trx_id, raw_date in raw_dates.items()
        ],
    )
    proposals = propose_months(ledger_df).collect()
    assert {
        row.trx_id: (row.trx_dt, row.proposed_month, row.basis, row.votes)
        for row in proposals
    } == expected
