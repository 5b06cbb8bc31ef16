"""Hand-calculated tests for balances, comparisons and controls: period and aging bucket boundaries, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal

from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.operators import balances, comparisons, quality, reconciliation
from tests.support import to_multiset, posting, table

Q3 = Period.containing(date(2018, 7, 1), QUARTER)
JULY, OCTOBER = (Period.containing(date(2018, month, 1), MONTH) for month in (7, 10))
US = ("US", 1, 1)
NULL_ACCOUNT_KEY = (None, None, None)
NULL_KEY_FIELDS = {"country": None, "dist_id": None, "bal_type_id": None}


def ledger(spark, *entries, more=()):
    """Build a ledger DataFrame from one account's ``(date, amount)`` entries plus the full rows in ``more``."""
    return table(spark, "ledger", [*(posting(*entry) for entry in entries), *more])


def test_running_and_trailing_totals_across_year_boundary(spark):
    ledger_df = ledger(
        spark,
        ("1/31/2017", "1"),
        ("12/31/2017", "10"),
        ("1/1/2018", "100"),
        more=[posting("1/1/2018", "x", **NULL_KEY_FIELDS)],
    )
    assert to_multiset(balances.running_balances(ledger_df)) == to_multiset(
        [
            (*US, "2017M01", 1, 1, 1),
            (*US, "2017M12", 10, 11, 11),
            (*US, "2018M01", 100, 100, 111),
            (*NULL_ACCOUNT_KEY, "2018M01", 0, 0, 0),
        ]
    )
    assert to_multiset(balances.trailing_totals(ledger_df)) == to_multiset(
        [
            (*US, "2017M01", 1, 1),
            (*US, "2017M12", 11, 2),
            (*US, "2018M01", 110, 2),
            (*NULL_ACCOUNT_KEY, "2018M01", 0, 1),
        ]
    )


def test_month_end_balances_forward_fill_inactive_months(spark):
    ledger_df = ledger(
        spark,
        ("3/1/2018", "5"),
        ("9/30/2018", "-5"),
        ("11/1/2018", "9"),
        more=[posting("10/31/2018", None, **NULL_KEY_FIELDS)],
    )
    assert to_multiset(
        balances.month_end_balances(ledger_df, JULY, OCTOBER)
    ) == to_multiset(
        [(f"2018M0{month}", *US, 5, "2018M03") for month in (7, 8)]
        + [(period, *US, 0, "2018M09") for period in ("2018M09", "2018M10")]
        + [("2018M10", *NULL_ACCOUNT_KEY, 0, "2018M10")]
    )


def test_roll_forward_and_daily_balances_at_quarter_boundaries(spark):
    entries = (
        ("6/30/2018", "10"),
        ("7/1/2018", "-4"),
        ("9/30/2018", "92"),
        ("9/30/2018", None),
        ("10/1/2018", "1000"),
    )
    ledger_df = ledger(
        spark, *entries, more=[posting("9/29/2018", "46", **NULL_KEY_FIELDS)]
    )
    assert to_multiset(balances.roll_forward(ledger_df, Q3)) == to_multiset(
        [(*US, 10, 92, -4, 98, 3), (*NULL_ACCOUNT_KEY, 0, 46, 0, 46, 1)]
    )
    assert to_multiset(balances.daily_balance_summary(ledger_df, Q3)) == to_multiset(
        [(*US, 644, 7.0, 6, 98), (*NULL_ACCOUNT_KEY, 92, 1.0, 0, 46)]
    )


def test_aging_applies_debits_fifo_with_inclusive_bucket_upper_bounds(spark):
    # These are 30, 31, 90, 91, 365 and 366 days before the end of the quarter.
    credit_dates = (
        "8/31/2018",
        "8/30/2018",
        "7/2/2018",
        "7/1/2018",
        "9/30/2017",
        "9/29/2017",
    )
    credits = zip(credit_dates, ("1", "20", "300", "4000", "50000", "600000"))
    settled_rows = [posting("1/1/2018", amount, dist_id=2) for amount in ("5", "-5")]
    ledger_df = ledger(spark, *credits, ("1/1/2016", "-599999"), more=settled_rows)
    assert to_multiset(balances.aged_balances(ledger_df, Q3)) == to_multiset(
        [(*US, 54322, 1, 320, 54000, 1)]
    )


def test_negative_balance_intervals_end_at_zero_and_use_end_of_day_balances(spark):
    entries = (
        ("1/1/2018", "-1"),
        ("1/3/2018", "-2"),
        ("1/5/2018", "3"),
        ("2/1/2018", "-9"),
        ("2/1/2018", "9"),
    )
    ledger_df = ledger(spark, *entries, ("10/31/2018", "-7"), ("11/1/2018", "7"))
    assert to_multiset(
        balances.find_negative_balance_intervals(ledger_df, OCTOBER)
    ) == to_multiset(
        [
            (*US, date(2018, 1, 1), date(2018, 1, 4), -3, False),
            (*US, date(2018, 10, 31), date(2018, 10, 31), -7, True),
        ]
    )


def test_dormancy_check_counts_unparseable_amount_as_activity(spark):
    non_dormant_rows = [
        posting("1/1/2016", "5", dist_id=2),
        posting("11/1/2017", "?", dist_id=2),
        posting("1/1/2016", "0", dist_id=3),
    ]
    ledger_df = ledger(
        spark, ("10/31/2017", "-0.000001"), ("11/1/2018", "1"), more=non_dormant_rows
    )
    assert to_multiset(
        balances.find_dormant_accounts(ledger_df, OCTOBER)
    ) == to_multiset([(*US, Decimal("-0.000001"), date(2017, 10, 31), 365)])


def test_month_comparison_distinguishes_missing_month_from_zero_total(spark):
    null_key_rows = [
        posting("9/1/2018", "3", **NULL_KEY_FIELDS),
        posting("10/1/2017", None, **NULL_KEY_FIELDS),
    ]
    ledger_df = ledger(
        spark,
        ("10/31/2018", "6"),
        ("10/1/2017", "-4"),
        ("11/1/2017", "99"),
        more=null_key_rows,
    )
    assert to_multiset(comparisons.compare_months(ledger_df, OCTOBER)) == to_multiset(
        [(*US, 6, None, -4, 6, 10, 2.5), (*NULL_ACCOUNT_KEY, None, 3, 0, -3, 0, None)]
    )


def test_annual_total_sums_raw_amounts_instead_of_rounded_quarters(spark):
    ledger_df = ledger(
        spark, ("3/31/2018", "0.005"), ("4/1/2018", "0.005"), ("7/1/2018", None)
    )
    assert to_multiset(comparisons.pivot_quarterly_totals(ledger_df)) == to_multiset(
        [(2018, *US, 0, 0, None, None, Decimal("0.01"))]
    )


def test_subtotals_distinguish_null_keys_from_rollup_levels(spark):
    ledger_df = ledger(
        spark,
        ("7/1/2018", "1.005"),
        more=[posting("9/30/2018", None, **NULL_KEY_FIELDS)],
    )
    assert to_multiset(comparisons.compute_subtotals(ledger_df, Q3)) == to_multiset(
        [
            ("account", *US, 1, "1.00"),
            ("type", "US", None, 1, 1, "1.00"),
            ("country", "US", None, None, 1, "1.00"),
        ]
        + [
            (level, *NULL_ACCOUNT_KEY, 1, None)
            for level in ("account", "type", "country")
        ]
        + [("grand", *NULL_ACCOUNT_KEY, 2, "1.00")]
    )


def test_ranking_breaks_ties_by_lowest_distributor_id(spark):
    totals = {9: "5", 3: "5", 4: "-1", 1: None, None: "100", 7: "-2"}
    ledger_df = ledger(
        spark,
        more=[
            posting("7/1/2018", amount, dist_id=dist_id)
            for dist_id, amount in totals.items()
        ],
    )
    assert to_multiset(
        comparisons.rank_top_distributors(ledger_df, places=3)
    ) == to_multiset(
        [
            ("2018Q3", "US", 1, 1, 3, 5),
            ("2018Q3", "US", 1, 2, 9, 5),
            ("2018Q3", "US", 1, 3, 4, -1),
        ]
    )


def test_quality_profile_counts_each_issue_and_allows_thirty_day_delay(spark):
    # All of these are loaded on 1 January 2018.
    entries = ("12/2/2017", None), ("12/1/2017", "1,5"), ("1/2/2018", "1"), ("soon", "")
    ledger_df = ledger(spark, *entries, more=[posting("1/1/2018", dist_id=None)])
    assert to_multiset(quality.profile_data_quality(ledger_df)) == to_multiset(
        [("2018M01", "US", 5, 1, 1, 2, 1, 1, 1, 1)]
    )


def test_duplicate_id_check_compares_raw_values(spark):
    first_loaded_at = datetime(2018, 1, 1)
    last_loaded_at = datetime(2018, 1, 2)
    duplicate_rows = [
        posting(None, "5.0", trx_id=1, memo=memo, loaded_at=loaded_at)
        for memo, loaded_at in (
            ("a", first_loaded_at),
            ("b", last_loaded_at),
            (None, last_loaded_at),
        )
    ]
    ledger_df = ledger(
        spark,
        (None, "1"),
        (None, "1"),
        more=[
            *duplicate_rows,
            posting(None, "5.00", trx_id=1),
            posting(None, trx_id=2),
        ],
    )
    assert to_multiset(quality.find_duplicate_ids(ledger_df)) == to_multiset(
        [(1, 4, 2, 10, first_loaded_at, last_loaded_at)]
    )


def test_finds_accounts_inconsistent_with_master_data(spark):
    master_dfs = table(
        spark, "distributors", [(1, None, "US", None), (2, None, None, None)]
    ), table(spark, "balance_types", [(1, None)])
    edge_case_rows = [
        posting(None, "2", country=None),
        posting(None, None, **NULL_KEY_FIELDS),
        posting(None, country="CA", dist_id=2),
    ]
    assert to_multiset(
        quality.find_mismatched_accounts(
            ledger(spark, (None, "1"), more=edge_case_rows), *master_dfs
        )
    ) == to_multiset(
        [
            (None, 1, 1, False, False, True, 1, 2),
            (*NULL_ACCOUNT_KEY, True, True, False, 1, 0),
        ]
    )


def test_missing_months_start_after_first_active_month(spark):
    ledger_df = ledger(
        spark,
        ("6/1/2018", "1"),
        ("8/31/2018", None),
        more=[posting(f"{month}/1/2018", **NULL_KEY_FIELDS) for month in (7, 10)],
    )
    assert to_multiset(
        quality.find_missing_months(ledger_df, JULY, OCTOBER)
    ) == to_multiset(
        [
            ("US", 1, "2018M09", "2018M10", 2, True),
            (None, None, "2018M08", "2018M09", 2, False),
        ]
    )


def test_outlier_threshold_is_exclusive(spark):
    # Both accounts have a median of 2.5 and a median absolute deviation of 1.
    amounts_by_dist_id = {1: ("1", "2", "3", "12.5"), 2: ("1", "2", "3", "12.500001")}
    rows = [
        posting(f"{7 + i}/1/2018", amount, dist_id=dist_id)
        for dist_id, amounts in amounts_by_dist_id.items()
        for i, amount in enumerate(amounts)
    ]
    assert to_multiset(
        quality.find_outlier_months(
            ledger(spark, more=rows), JULY, OCTOBER, min_months=4
        )
    ) == to_multiset([("US", 2, 1, "2018M10", Decimal("12.500001"), 2.5, 1.0)])


def test_control_totals_assign_each_row_to_exactly_one_bucket(spark):
    ledger_df = ledger(
        spark,
        ("6/30/2018", "1"),
        ("7/1/2018", "-2"),
        ("9/30/2018", "x"),
        ("10/1/2018", "4"),
        ("9/31/2018", "8"),
    )
    assert to_multiset(
        reconciliation.compute_control_totals(ledger_df, Q3).drop(
            "trx_iso_cntry_cd", "bal_type_id"
        )
    ) == to_multiset(
        [
            ("before", 1, 0, 1, 0),
            ("inside", 2, 1, 0, -2),
            ("after", 1, 0, 4, 0),
            ("undated", 1, 0, 8, 0),
        ]
    )


def test_finds_half_even_rounding_differences_between_months_and_quarter(spark):
    ledger_df = ledger(
        spark, ("7/1/2018", "0.025"), ("9/1/2018", "0.025"), ("10/1/2018", "0.015")
    )
    assert to_multiset(
        reconciliation.find_rounding_differences(ledger_df)
    ) == to_multiset([("2018Q3", *US, *map(Decimal, ("0.05", "0.04", "0.01")))])


def test_row_loaded_exactly_at_publication_time_is_late(spark):
    published_at = datetime(2018, 10, 6)
    before_publication = datetime(2018, 10, 5, 23, 59, 59)
    rows = [
        posting("9/1/2018", "1", loaded_at=before_publication),
        posting("9/30/2018", "2", loaded_at=published_at),
    ]
    rows.append(posting("9/1/2018", None, loaded_at=published_at, **NULL_KEY_FIELDS))
    assert to_multiset(
        reconciliation.find_late_arrivals(ledger(spark, more=rows))
    ) == to_multiset(
        [
            ("2018M09", *US, 1, 1, 2, 3, published_at),
            ("2018M09", *NULL_ACCOUNT_KEY, None, 1, 0, 0, published_at),
        ]
    )
