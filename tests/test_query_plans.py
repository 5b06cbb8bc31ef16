"""Tests for physical query plans, which determine how the jobs scale to large ledgers."""

import re
from collections.abc import Collection
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallybook.jobs.loads import load_typed_ledger
from tallybook.operators import reports
from tallybook.operators.postings import merge_spans, with_date
from tallybook.plans.catalog import discover_queries
from tallybook.plans.workspace import read_ledger_table
from tallybook.sources.ledger import read_ledger
from tests.support import to_multiset, get_physical_plan

AS_OF = date(2018, 11, 15)

# Expected shuffle count for each query that runs as a single plan from scan to result.
EXPECTED_SHUFFLES = {
    **dict.fromkeys(
        ["with_periods", "period_extract", "request_validation", "previous_periods"], 0
    ),
    **dict.fromkeys(["expand_periods", "span_windows", "report_windows"], 0),
    **dict.fromkeys(
        ["balance_totals", "balance_roll_forward", "balance_aging", "dormant_balances"],
        1,
    ),
    **dict.fromkeys(
        ["period_comparison", "quarterly_crosstab", "report_control_totals"], 1
    ),
    **dict.fromkeys(
        [
            "quarter_month_reconciliation",
            "late_row_restatements",
            "approx_heavy_distributors",
        ],
        1,
    ),
    **dict.fromkeys(
        [
            "running_balances",
            "trailing_twelve_months",
            "average_daily_balance",
            "top_distributors",
        ],
        2,
    ),
    **dict.fromkeys(
        [
            "negative_balance_spells",
            "report_subtotals",
            "missing_months",
            "unusual_month_totals",
        ],
        2,
    ),
    **dict.fromkeys(
        ["ledger_quality_profile", "duplicate_postings", "approx_active_distributors"],
        2,
    ),
    **dict.fromkeys(["misspelt_country_accounts", "switchover_differences"], 2),
}


def check_plan(plan: str, shuffles: int) -> None:
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_uses_one_scan_and_expected_shuffles(spark, sample_dir, name):
    check_plan(
        get_physical_plan(discover_queries()[name](spark, sample_dir)),
        EXPECTED_SHUFFLES[name],
    )


def test_reports_use_one_scan_one_parse_and_one_shuffle(spark, sample_dir):
    ledger_df = read_ledger_table(spark, sample_dir)
    range_items = reports.parse_range(
        spark, "2017Q1, 2016M01-2018M03, 2018M04..2018M06"
    )
    for report_df in (
        reports.last_report(ledger_df, "month", AS_OF),
        reports.upto_report(ledger_df, "quarter", AS_OF),
        reports.build_all_reports(ledger_df, "month"),
        reports.build_range_reports(ledger_df, range_items),
    ):
        plan = get_physical_plan(report_df)
        check_plan(plan, shuffles=1)
        assert "partial_sum" in plan
        assert "memo" not in plan
        assert (
            len([node for node in plan.splitlines() if "regexp_replace" in node]) == 1
        )


@pytest.mark.parametrize(
    "name", ["csv_scan_audit", "csv_type_inference", "delivery_completeness"]
)
def test_only_large_files_and_partial_aggregates_are_shuffled(spark, sample_dir, name):
    _, count_shuffle_subplan, block_shuffle_subplan = get_physical_plan(
        discover_queries()[name](spark, sample_dir)
    ).split("Exchange")
    assert "partial_count" in count_shuffle_subplan.splitlines()[1]
    assert re.search(r"octet_length\(file_text#\d+\) > ", block_shuffle_subplan)


def test_date_filters_are_pushed_down_to_scan(spark, sample_dir, tmp_path):
    raw_df = read_ledger_table(spark, sample_dir)
    load_typed_ledger(raw_df, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    typed_plan = get_physical_plan(
        reports.last_report(
            read_ledger(spark, str(tmp_path / "typed")), "quarter", AS_OF
        )
    )
    assert (
        "GreaterThanOrEqual(trx_dt,2018-07-01), LessThan(trx_dt,2018-10-01)"
        in typed_plan
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2018M07[^]]*<= 2018M09", typed_plan)
    assert "StringContains(trx_dt,/2018)" in get_physical_plan(
        reports.last_report(raw_df, "quarter", AS_OF)
    )


@pytest.mark.parametrize("name", ["top_distributors", "audit_sample"])
def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(discover_queries()[name](spark, sample_dir)),
    )


def test_many_overlapping_windows_are_expanded_after_monthly_aggregation(
    spark, sample_dir
):
    ledger_df = read_ledger_table(spark, sample_dir)
    spans = [
        f"2016M{start_month}..{year}M{end_month}"
        for start_month in range(1, 11)
        for year in (2017, 2018)
        for end_month in range(1, 11)
    ]
    range_items = reports.parse_range(
        spark,
        ", ".join([*spans, "2017M01-2017M05", "2017M03", "2017Q1", "0001Q1..9999Q4"]),
    )
    report_df = reports.build_range_reports(ledger_df, range_items)
    plan = get_physical_plan(report_df)
    check_plan(plan, shuffles=2)
    assert (
        "[window#" not in plan.rpartition("Exchange")[2]
        and "CASE WHEN ((month_index" not in plan
    )
    subset_dfs = [
        reports.build_range_reports(ledger_df, range_items[start : start + 2])
        for start in (0, 198, 200, 202)
    ]
    expected = set().union(*(to_multiset(df) for df in subset_dfs))
    labels = {row[0] for row in expected}
    assert len(labels) == 11 and to_multiset(
        report_df.filter(report_df.period.isin(*labels))
    ) == to_multiset(expected)
    assert report_df.select("period").distinct().count() == 207


def create_table_with_unreadable_months(
    raw_df, base_dir, readable_months: Collection[str]
):
    """Load ``raw_df`` into a typed table and corrupt every partition outside ``readable_months``.

    Any query that reads a corrupted partition fails.
    """
    load_typed_ledger(raw_df, str(base_dir / "typed"), str(base_dir / "quarantine"))
    typed_df = read_ledger(raw_df.sparkSession, str(base_dir / "typed"))
    for file in (base_dir / "typed").rglob("*.parquet"):
        if file.parent.name[-7:] not in readable_months:
            file.write_text("spoilt on purpose")
    return typed_df


def test_quarterly_report_on_typed_table_prunes_other_partitions(
    spark, sample_dir, tmp_path
):
    raw_df = read_ledger_table(spark, sample_dir)
    typed_df = create_table_with_unreadable_months(
        raw_df, tmp_path, ["2018M07", "2018M08", "2018M09"]
    )
    assert to_multiset(reports.last_report(typed_df, "quarter", AS_OF)) == to_multiset(
        reports.last_report(raw_df, "quarter", AS_OF)
    )


@pytest.mark.parametrize(
    "months",
    [
        ["2016M01", "2018M10"],
        [f"{year}M{month:02d}" for year in range(1900, 2030) for month in (1, 2, 7)],
    ],
    ids=["two", "hundreds"],
)
def test_period_list_prunes_partitions_between_periods(
    spark, sample_dir, tmp_path, months
):
    raw_df = read_ledger_table(spark, sample_dir)
    range_items = reports.parse_range(spark, ", ".join(months))
    expected = to_multiset(
        row
        for row in reports.build_all_reports(raw_df, "month").collect()
        if row.period in months
    )
    assert len({row[0] for row in expected}) >= 2
    assert (
        to_multiset(
            reports.build_range_reports(
                create_table_with_unreadable_months(raw_df, tmp_path, months),
                range_items,
            )
        )
        == expected
    )
    assert to_multiset(reports.build_range_reports(raw_df, range_items)) == expected


def test_each_period_list_interval_is_pushed_down_to_scan(spark, sample_dir, tmp_path):
    raw_df = read_ledger_table(spark, sample_dir)
    range_items = reports.parse_range(spark, "1999M01, 2018M10, 2018Q3")
    string_column_plan = get_physical_plan(
        reports.build_range_reports(raw_df, range_items)
    )
    assert (
        "Or(StringContains(trx_dt,/1999),StringContains(trx_dt,/2018))"
        in string_column_plan
    )

    with_date(raw_df).withColumn("trx_dt", col("trx_date")).select(
        *raw_df.columns
    ).write.parquet(str(tmp_path / "dated"))
    date_column_plan = get_physical_plan(
        reports.build_range_reports(
            spark.read.parquet(str(tmp_path / "dated")), range_items
        )
    )
    for start, end_exclusive in (
        ("1999-01-01", "1999-02-01"),
        ("2018-07-01", "2018-11-01"),
    ):
        assert (
            f"And(GreaterThanOrEqual(trx_dt,{start}),LessThan(trx_dt,{end_exclusive}))"
            in date_column_plan
        )


def test_merges_adjacent_and_overlapping_spans():
    assert merge_spans([(5, 6), (1, 2), (3, 3), (5, 9), (6, 7)]) == [(1, 3), (5, 9)]
    assert merge_spans([(8, None), (None, 2), (1, 4), (9, 10)]) == [
        (None, 4),
        (8, None),
    ]
