"""Data skew tests: a hot key must not end up in a single task, even with auto-broadcast joins and AQE disabled."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nullif, spark_partition_id, when

from tallybook import skew
from tallybook.functions.periods import QUARTER, Period
from tallybook.models.anomalies import score_anomalies
from tallybook.models.balance_types import suggest_balance_types
from tallybook.operators.corrections import (
    apply_corrections,
    compute_restated_totals,
    split_by_corrections,
    winning_corrections,
)
from tallybook.operators.hierarchy import rollup_group_totals
from tallybook.operators.reversals import match_reversals
from tallybook.operators.statements import statements
from tallybook.storage.scratch import materialize_with_count
from tests.support import (
    NEW_YEAR,
    to_multiset,
    get_physical_plan,
    posting,
    session_settings,
    table,
)

NUM_ROWS = 900


@pytest.fixture(autouse=True)
def plain_session(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings | {"spark.sql.adaptive.enabled": "false"}):
        yield


def make_skewed_key(busy, row_index):
    return busy if row_index % 4 else row_index


def create_skewed_ledger(spark):
    rows = [
        posting(
            f"{1 + n % 3}/1/2018",
            str(n % 50),
            trx_id=None if n % 3 == 0 else make_skewed_key(7, n),
            dist_id=make_skewed_key(1, n),
            bal_type_id=1 + n % 2,
            memo=None if n % 4 else f"memo {chr(97 + n % 26)}",
            loaded_at=datetime(2018, 6, 1) if n % 5 else NEW_YEAR,
        )
        for n in range(NUM_ROWS)
    ]
    return table(spark, "ledger", rows)


def create_corrections_df(spark):
    return table(
        spark,
        "ledger_corrections",
        [(n, n, "UD"[n % 2], "1/1/2018", "US", 1, 1, "5", NEW_YEAR) for n in range(30)],
    )


JOBS = {
    "statements": lambda spark: statements(
        table(
            spark,
            "range_requests",
            [(n, make_skewed_key(1, n), "2018Q1", NEW_YEAR) for n in range(NUM_ROWS)],
        ),
        create_skewed_ledger(spark),
    ),
    "merge": lambda spark: apply_corrections(
        create_skewed_ledger(spark), winning_corrections(create_corrections_df(spark))
    ),
    "restatement": lambda spark: compute_restated_totals(
        create_skewed_ledger(spark), create_corrections_df(spark)
    ),
    "reversals": lambda spark: match_reversals(
        table(
            spark,
            "ledger",
            [
                posting("1/1/2018", "+-+"[n % 3] + str(make_skewed_key(5, n % 40)))
                for n in range(NUM_ROWS)
            ],
        )
    ),
    "suggestions": lambda spark: suggest_balance_types(
        create_skewed_ledger(spark), date(2018, 2, 1)
    ),
    "anomalies": lambda spark: score_anomalies(create_skewed_ledger(spark)).select(
        "trx_id", F.round("score", 6)
    ),
    "groups": lambda spark: rollup_group_totals(
        create_skewed_ledger(spark),
        table(
            spark,
            "distributors",
            [(n, min(n - 1, 1), None, None) for n in range(NUM_ROWS)],
        ),
        Period.containing(date(2018, 1, 1), QUARTER),
    ),
}


def test_lookup_keeps_hot_key_rows_in_their_input_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 8).select(
        "id", when(col("id") % 4 == 0, col("id")).cast("int").alias("key")
    )
    lookup_df = spark.range(-1, 4000).select(
        nullif("id", lit(-1)).alias("key"), col("id").alias("value")
    )
    joined_df = skew.look_up(skewed_df, lookup_df, ["key"], "left")
    assert to_multiset(joined_df) == to_multiset(
        (n, None, -1) if n % 4 else (n, n, n if n < 4000 else None) for n in range(8000)
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 750
    )


@pytest.mark.parametrize("name", JOBS)
def test_skew_handling_avoids_hot_keys_in_shuffle_joins_and_preserves_results(
    spark, monkeypatch, name
):
    original_join = skew.join_on_keys
    original_broadcast = broadcast
    broadcast_dfs = []
    max_key_counts = []

    def spy_broadcast(df):
        broadcast_dfs.append(original_broadcast(df))
        return broadcast_dfs[-1]

    def spy_join(left, right, keys, how):
        if right not in broadcast_dfs:
            max_key_counts.append(
                left.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
            )
        return original_join(left, right, keys, how)

    def run_job():
        max_key_counts.clear()
        return to_multiset(JOBS[name](spark)), max(max_key_counts)

    monkeypatch.setattr(skew, "join_on_keys", spy_join)
    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    skew_aware_rows, skew_aware_max_count = run_job()
    monkeypatch.setattr(skew, "BUSY_ROWS", 10**9)
    baseline_rows, baseline_max_count = run_job()
    assert skew_aware_max_count < 200 < 400 < baseline_max_count
    assert skew_aware_rows == baseline_rows


@pytest.mark.parametrize("size", [30_000, 3_000_000])
def test_detects_hot_keys_with_constant_sample_size(spark, monkeypatch, size):
    original_commonest = skew.HotKeyStats._commonest
    sample_sizes = []

    def spy_commonest(key_stats, sample_df):
        sample_sizes.append(sample_df.count())
        return original_commonest(key_stats, sample_df)

    monkeypatch.setattr(skew.HotKeyStats, "_commonest", spy_commonest)
    # One hot key (-1) is evenly distributed; the other (null) appears only at the end of the input.
    key = when(col("id") % 3 == 0, -1).when(col("id") < 0.7 * size, col("id"))
    df = spark.range(0, size, 1, 8).select(key.alias("key"))
    assert to_multiset(
        df.filter(skew.is_hot_key(df, ["key"], row_count=size)).distinct()
    ) == to_multiset([(-1,), (None,)])
    assert sample_sizes == [pytest.approx(4000, rel=0.1)]


@pytest.mark.parametrize(("size", "expected"), [(0, []), (100_000, [-1, None])])
def test_collects_key_stats_during_materialization(spark, monkeypatch, size, expected):
    monkeypatch.setattr(
        skew.HotKeyStats,
        "_commonest",
        lambda *_: pytest.fail("the keys were counted in a job"),
    )
    key = when(col("id") % 3 == 0, -1).when(col("id") < 0.7 * size, col("id"))
    df = spark.range(0, 300_000, 1, 8).filter(col("id") < size).select(key.alias("key"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        keys_df, key_stats = skew.materialize_with_key_stats(
            df, ["key"], lambda observed_df: observed_df.distinct()
        )
    assert to_multiset(keys_df.filter(key_stats.is_busy)) == to_multiset(zip(expected))


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", 0), ("id * id = 2", 0), ("id % 4 = 0", 25)]
)
def test_counts_rows_during_materialization(spark, condition, expected):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        materialized_df, row_count = materialize_with_count(
            spark.range(100).filter(condition).repartition(3).distinct()
        )
    assert row_count == materialized_df.count() == expected


def test_uncorrected_rows_are_not_shuffled(spark):
    ledger_df = spark.range(20_000).select(nullif("id", lit(0)).alias("trx_id"))
    uncorrected_df, joined_df = split_by_corrections(
        ledger_df, spark.range(0, 20_000, 40).toDF("trx_id").withColumn("x", lit(1))
    )
    assert "Exchange" not in get_physical_plan(uncorrected_df)
    assert joined_df.filter("x = 1").count() == 499 and joined_df.count() < 1000
    assert (
        uncorrected_df.count() + joined_df.count() == 20_000
        and uncorrected_df.filter("trx_id IS NULL").count() == 1
    )


def test_corrections_exceeding_filter_limit_are_joined_without_materializing_ledger(
    spark, monkeypatch
):
    ledger_df = create_skewed_ledger(spark)
    latest_corrections_df = winning_corrections(create_corrections_df(spark))
    expected = to_multiset(apply_corrections(ledger_df, latest_corrections_df))
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", 1)
    corrected_df = apply_corrections(ledger_df, latest_corrections_df)
    assert corrected_df.inputFiles() == []
    assert to_multiset(corrected_df) == expected


def test_many_to_many_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(4000).select(
        "id", when(col("id") % 4 == 0, col("id") % 40).alias("key")
    )
    right_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (4, "c"), (5, "d")], "key bigint, value string"
    )
    joined_df = skew.salted_join(
        left_df, right_df, ["key"], skew.HotKeyStats(left_df, ["key"]).parts
    )
    expected = [(n, None, value) for n in range(4000) if n % 4 for value in "ab"]
    assert to_multiset(joined_df) == to_multiset(
        [*expected, *((n, 4, "c") for n in range(4, 4000, 40))]
    )
    assert (
        joined_df.filter("key IS NULL").select(spark_partition_id()).distinct().count()
        > 1
    )
