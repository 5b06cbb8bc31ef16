"""Tests that operators stay correct when a large group is split across partitions."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.functions.periods import QUARTER, Period
from tallybook.operators import reversals
from tallybook.operators.hierarchy import rollup_group_totals, find_root_ancestors
from tallybook.operators.running import SLICE_COLUMN, slice_by_range, with_running_sums
from tallybook.plans.catalog import discover_queries
from tallybook.plans.cross_check import load_cross_check_sql
from tests.support import to_multiset, connect_duckdb, posting, table

pytestmark = pytest.mark.usefixtures("many_small_partitions")


def test_running_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    keys = [
        rng.choice([None, "busy", "busy", "busy", f"k{n % 50}"]) for n in range(3000)
    ]
    rows = [
        (key, position, rng.choice([None, -1, 2])) for position, key in enumerate(keys)
    ]
    totals, expected = defaultdict(int), []
    for key, position, value in rows:
        totals[key] += value or 0
        expected.append((key, position, value, totals[key]))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, position int, value int")

    assert to_multiset(
        with_running_sums(df, ["key"], ["position"], {"total": col("value")})
    ) == to_multiset(expected)
    partition_sizes_df = (
        slice_by_range(df, ["key", "position"]).groupBy(SLICE_COLUMN).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 6


@pytest.mark.parametrize(
    "name",
    [
        "reversal_matching",
        "stream_negative_balance_alerts",
        "stream_statement_requests",
    ],
)
def test_running_sum_queries_match_reference_sql_with_many_partitions(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(reversals, "_NUMBERS_PER_PIECE", 16)
    query = discover_queries()[name]
    assert to_multiset(query(spark, awkward_dir)) == to_multiset(
        connect_duckdb(awkward_dir).execute(load_cross_check_sql(query)).fetchall()
    )


def test_root_ancestors_and_rollups_match_naive_traversal(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 400)
    parents = {
        dist_id: rng.choice([*ids[:200], None, 9999, dist_id]) for dist_id in ids[:200]
    }
    # Add one long cycle, with a longer chain leading into it.
    parents |= dict(zip(ids[200:], ids[201:])) | {ids[-1]: ids[-37]}
    active_ids = rng.sample(ids, 150)

    expected_roots = []
    members_by_ancestor = defaultdict(set)
    for dist_id in ids:
        path = [dist_id]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] in path:
            expected_roots.append((dist_id, "loop", None, None))
        else:
            expected_roots.append(
                (
                    dist_id,
                    "rooted" if parents[path[-1]] is None else "broken",
                    path[-1],
                    len(path) - 1,
                )
            )
        for ancestor in path if dist_id in active_ids else []:
            members_by_ancestor[ancestor].add(dist_id)

    distributors_df = table(
        spark,
        "distributors",
        [(dist_id, parent, None, None) for dist_id, parent in parents.items()],
    )
    ledger_df = table(
        spark,
        "ledger",
        [
            posting("1/1/2018", str(dist_id), dist_id=dist_id)
            for dist_id in [*active_ids, 9999]
        ],
    )
    assert to_multiset(find_root_ancestors(distributors_df)) == to_multiset(
        expected_roots
    )
    assert to_multiset(
        rollup_group_totals(
            ledger_df, distributors_df, Period.containing(date(2018, 1, 1), QUARTER)
        )
    ) == to_multiset(
        (
            ancestor,
            "US",
            1,
            ancestor if ancestor in active_ids else 0,
            sum(members),
            len(members),
        )
        for ancestor, members in members_by_ancestor.items()
    )
