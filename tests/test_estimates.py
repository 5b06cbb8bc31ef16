"""Check approximate aggregates against exact results, and samples against their expected distribution."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.operators import estimates
from tallybook.plans.insights import queries
from tallybook.plans.workspace import read_ledger_table
from tests.support import run_duckdb_query, to_multiset, posting, table

OCTOBER = Period.containing(date(2018, 10, 1), MONTH)
THIRD_QUARTER = Period.containing(date(2018, 7, 1), QUARTER)


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def generate_ledger(spark, num_rows: int, dist_id, amount=None):
    """Generate a synthetic ledger for testing sketches at sizes where they are no longer exact."""
    return spark.range(num_rows, numPartitions=4).select(
        lit("9/5/2018").alias("trx_dt"),
        lit("US").alias("trx_iso_cntry_cd"),
        dist_id.alias("dist_id"),
        lit(1).alias("bal_type_id"),
        (col("id") if amount is None else amount).cast("string").alias("bal_amt"),
    )


def test_active_distributor_estimates_are_close_to_exact_counts(spark, data_dir):
    windows = [
        ("month", "month", "true"),
        ("quarter", "quarter", "true"),
        ("upto", "'2018M10'", "month <= '2018M10'"),
    ]
    exact_counts = {
        (window_type, period, country): count
        for window_type, period_expr, predicate in windows
        for period, country, count in run_duckdb_query(
            data_dir,
            f"SELECT {period_expr}, trx_iso_cntry_cd, count(DISTINCT dist_id) FROM postings "
            f"WHERE month IS NOT NULL AND dist_id IS NOT NULL AND {predicate} GROUP BY ALL",
        )
    }
    estimated_counts = {
        tuple(row[:3]): row[3]
        for row in queries.approx_active_distributors(spark, data_dir).collect()
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


def test_active_distributor_estimates_are_within_tolerance_at_high_cardinality(spark):
    estimates_df = estimates.estimate_active_distributors(
        generate_ledger(spark, 300_000, col("id") % 100_000), OCTOBER
    )
    assert [row.distributor_count for row in estimates_df.collect()] == pytest.approx(
        [100_000] * 3, rel=0.05
    )


def check_quantiles(quantile_rows, balances_by_group: dict) -> None:
    assert Counter(
        (row.trx_iso_cntry_cd, row.bal_type_id) for row in quantile_rows
    ) == dict.fromkeys(balances_by_group, 5)
    for row in quantile_rows:
        balances = balances_by_group[row.trx_iso_cntry_cd, row.bal_type_id]
        assert row.account_count == len(balances)
        assert row.balance in balances
        assert 100 * sum(balance < row.balance for balance in balances) <= (
            row.pct + 1
        ) * len(balances)
        assert 100 * sum(balance <= row.balance for balance in balances) >= (
            row.pct - 1
        ) * len(balances)


def test_quantiles_are_actual_balances_within_rank_error(spark, data_dir):
    balances_by_group = defaultdict(list)
    sql = "SELECT trx_iso_cntry_cd, bal_type_id, dist_id, coalesce(sum(amount), 0) FROM postings"
    for country, bal_type_id, _, balance in run_duckdb_query(
        data_dir, f"{sql} WHERE month <= '2018M10' GROUP BY ALL"
    ):
        balances_by_group[country, bal_type_id].append(balance)
    check_quantiles(
        queries.approx_balance_quantiles(spark, data_dir).collect(), balances_by_group
    )


def test_quantiles_are_within_rank_error_at_high_cardinality(spark):
    quantile_rows = estimates.estimate_balance_quantiles(
        generate_ledger(spark, 100_000, col("id")), OCTOBER
    ).collect()
    check_quantiles(quantile_rows, {("US", 1): range(100_000)})


def check_heavy_hitters(heavy_hitters, exact_counts: dict) -> None:
    period_totals = Counter()
    for (period, _), count in exact_counts.items():
        period_totals[period] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * period_totals[key[0]]
    } <= {tuple(r[:2]) for r in heavy_hitters}
    for period, dist_id, est_rows, quarter_rows in heavy_hitters:
        assert quarter_rows == period_totals[period]
        assert (
            exact_counts[period, dist_id]
            >= 0.001 * quarter_rows
            >= abs(est_rows - exact_counts[period, dist_id])
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    sql = "SELECT quarter, dist_id, count(*) FROM postings WHERE month IS NOT NULL AND dist_id IS NOT NULL GROUP BY ALL"
    exact_counts = {
        (period, dist_id): count
        for period, dist_id, count in run_duckdb_query(data_dir, sql)
    }
    check_heavy_hitters(
        queries.approx_heavy_distributors(spark, data_dir).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    ledger_df = generate_ledger(
        spark,
        400_000,
        when(row_id % 500 == 0, -1).when(row_id % 3 == 1, -2).otherwise(row_id),
    )
    exact_counts = Counter(
        ("2018Q3", -1 if n % 500 == 0 else -2 if n % 3 == 1 else n)
        for n in range(400_000)
    )
    check_heavy_hitters(
        estimates.find_frequent_distributors(ledger_df).collect(), exact_counts
    )


def test_sampling_is_without_replacement_and_deterministic(spark, data_dir):
    columns = "trx_iso_cntry_cd, bal_type_id, trx_id, trx_dt, dist_id, bal_amt"
    population = run_duckdb_query(
        data_dir, f"SELECT {columns} FROM postings WHERE quarter = '2018Q3'"
    )
    sample_df = queries.audit_sample(spark, data_dir)

    assert to_multiset(sample_df.drop("draw_no", "stratum_rows")) <= to_multiset(
        population
    )
    assert to_multiset(sample_df.select(*sample_df.columns[:4])) == to_multiset(
        (*stratum, draw_no, size)
        for stratum, size in Counter(row[:2] for row in population).items()
        for draw_no in range(1, min(size, 25) + 1)
    )
    assert to_multiset(
        estimates.stratified_sample(
            read_ledger_table(spark, data_dir).repartition(5), THIRD_QUARTER
        )
    ) == to_multiset(sample_df)
    assert to_multiset(queries.audit_sample(spark, data_dir, seed=1)) != to_multiset(
        sample_df
    )


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    num_strata = 150
    rows = [
        posting("7/1/2018", bal_type_id=stratum, trx_id=0)
        for stratum in range(num_strata)
        for _ in range(40)
    ]
    rows += [
        posting("8/1/2018", bal_type_id=stratum, trx_id=n)
        for stratum in range(num_strata)
        for n in range(80)
    ]
    sample_df = estimates.stratified_sample(table(spark, "ledger", rows), THIRD_QUARTER)
    duplicate_counts_df = sample_df.groupBy("bal_type_id").agg(
        count_if(col("trx_dt") == "7/1/2018").alias("drawn")
    )
    mean, variance = duplicate_counts_df.agg(avg("drawn"), F.variance("drawn")).first()
    # Hypergeometric mean and variance for drawing 25 of 120 rows, a third of which are duplicates.
    assert mean == pytest.approx(25 / 3, abs=0.6)
    assert variance == pytest.approx(25 * (1 / 3) * (2 / 3) * 95 / 119, rel=0.4)


def test_rejects_min_share_below_sketch_error_bound(spark):
    with pytest.raises(ValueError, match="min_share"):
        estimates.find_frequent_distributors(
            table(spark, "ledger", []), min_share=0.00001
        )
