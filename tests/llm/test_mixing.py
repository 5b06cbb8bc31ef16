import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallybook.llm import mixing
from tallybook.llm.mixing import apply_mix, pivotal_round, plan_mix
from tests.llm.support import documents
from tests.support import to_multiset


def test_pivotal_round_preserves_total_and_expected_values():
    rng = random.Random(1)
    amounts = [3, 0, 50, 7, 10, 1]
    capacities = [10, 5, 60, 20, 10, 3]
    outcomes = np.array(
        [
            pivotal_round(amounts, capacities, [rng.random() for _ in amounts])
            for _ in range(20_000)
        ]
    )
    assert (outcomes.sum(axis=1) == sum(amounts)).all()
    assert ((outcomes > 0) & (outcomes < capacities)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) / capacities == pytest.approx(
        np.divide(amounts, capacities), abs=0.015
    )


def test_source_targets_are_capped_redistributed_and_met(spark):
    # In code point order, the source weights are 5, 2, 1, 5 and 2.
    word_counts = {"Z": 1000, "a": 9000, "b": 8000, "é": 0, None: 2000}
    rows = [
        (None, "w " * 10, source)
        for source, total in word_counts.items()
        for _ in range(total // 10)
    ]
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)] + [
        (-1, None, "é"),
        (-2, " ", "é"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    plan_rows = plan_mix(docs_df, fan_in=12).collect()
    targets = {"Z": 2000, "a": 16000, "b": 8000, "é": 0, None: 4000}
    assert {row.source: (row.source_size, row.target) for row in plan_rows} == {
        s: (word_counts[s], targets[s]) for s in word_counts
    }
    sampled_words = Counter()
    for row in plan_rows:
        sampled_words[row.source] += row.size * row.copies
    assert sampled_words == targets
    assert len(plan_rows) == len(rows) and {
        row.copies for row in plan_rows if row.source == "a"
    } == {1, 2}
    assert to_multiset(plan_mix(docs_df.repartition(7), fan_in=12)) == to_multiset(
        plan_rows
    )


def test_apply_mix_emits_planned_number_of_copies(spark):
    rng = random.Random(3)
    rows = [(doc_id, "w " * rng.randrange(60), "big") for doc_id in range(500)] + [
        (None, "w " * 50_000, "long")
    ]
    rows += [(900, "twin words", "twins")] * 40 + [(901, "unlisted", "other")]
    docs_df = documents(spark, rows, clashing=True)
    plan_df = plan_mix(docs_df, {"big": 10, "long": 50, "twins": 0.05}, budget=1.0)
    planned_copies = Counter()
    sampled_words = Counter()
    targets = {}
    for row in plan_df.collect():
        planned_copies[row.doc_id] += row.copies
        sampled_words[row.source] += row.size * row.copies
        targets[row.source] = row.target
    assert (
        abs(sampled_words["big"] - targets["big"]) <= 30
        and abs(sampled_words["twins"] - targets["twins"]) <= 1
    )
    assert not sampled_words["other"]
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_copies
    )


def test_partitions_stay_balanced_with_skewed_source(spark, monkeypatch):
    original_materialize = mixing.materialize
    partition_sizes = []

    def spy_materialize(df):
        if "group" in df.columns:
            partition_sizes.extend(
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_materialize(df)

    docs_df = documents(
        spark,
        [
            (i, "w " * (1 + i % 7), f"s{i % 20}" if i % 3 else "hot")
            for i in range(9000)
        ],
    )
    baseline_plan = to_multiset(plan_mix(docs_df))
    monkeypatch.setattr(mixing, "materialize", spy_materialize)
    monkeypatch.setattr(mixing, "task_count", lambda spark: 13)
    assert to_multiset(plan_mix(docs_df)) == baseline_plan
    assert len(partition_sizes) == 13 and max(partition_sizes) < 1.25 * 9000 / 13


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df)).collect() == []
