"""Tests for the quarter close and posting version history, using hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallybook.columns import LEDGER_COLUMNS
from tallybook.jobs import quarter_close
from tallybook.operators import switchover
from tallybook.operators.corrections import apply_corrections, winning_corrections
from tallybook.operators.switchover import unchecked_month
from tallybook.operators.versions import ledger_as_of, posting_versions
from tests.support import (
    to_multiset,
    evaluate_column_function,
    posting,
    read_report_files,
    table,
)

AS_OF = date(2018, 11, 15)
CUT_OFF = datetime(2018, 10, 6)


def make_correction(
    correction_id,
    trx_id,
    change_kind,
    corrected_at,
    trx_dt="8/1/2018",
    amount="0",
    dist_id=1,
):
    return (
        correction_id,
        trx_id,
        change_kind,
        trx_dt,
        "US",
        dist_id,
        1,
        amount,
        corrected_at,
    )


def day(day_of_month, hour=0):
    return datetime(2018, 10, day_of_month, hour)


LEDGER = [
    *[posting("7/1/2018", "10", trx_id=1)] * 3,
    *[posting("9/30/2018", "100")] * 2,
    *[posting("8/1/2018", "1000", trx_id=2)] * 2,
    posting("8/1/2018", "5", trx_id=3, dist_id=None),
    posting("6/30/2018", "7", trx_id=4),
    posting("N/A", "9", trx_id=5),
]
CORRECTIONS = [
    make_correction(1, 2, "U", day(1), amount="2000", dist_id=2),
    make_correction(2, 3, "D", day(5, 23)),
    make_correction(3, 4, "U", day(2), amount="0.5"),
    make_correction(4, 1, "u", day(2)),
]


def test_close_reconciles_each_account_and_ignores_late_arriving_data(spark, tmp_path):
    late_arrivals = [posting("8/1/2018", "1", loaded_at=CUT_OFF)], [
        make_correction(9, 1, "D", CUT_OFF)
    ]
    for extra_postings, extra_corrections in (([], []), late_arrivals):
        ledger_df = table(spark, "ledger", LEDGER + extra_postings)
        corrections_df = table(
            spark, "ledger_corrections", CORRECTIONS + extra_corrections
        )
        assert to_multiset(
            quarter_close.close_quarter(ledger_df, corrections_df, str(tmp_path), AS_OF)
        ) == to_multiset(
            [
                ("US", 1, 1, 2230, -1020, -999.5, 210.5, 4),
                ("US", 2, 1, 0, 0, 2000, 2000, 1),
                ("US", None, 1, 5, 0, -5, 0, 0),
            ]
        )
    assert (
        list(read_report_files(tmp_path / "reports").values())
        == [["US,1,1,210.50", "US,2,1,2000.00"]] * 2
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/set_aside").select("trx_id", "reason", "copies")
    ) == to_multiset(
        [
            (1, "resent", 2),
            (2, "resent", 1),
            (1, "unknown_change_kind", None),
            (5, "unreadable_date", None),
        ]
    )


def test_close_is_not_published_when_reconciliation_fails(spark, tmp_path, monkeypatch):
    original_replace_table = quarter_close.replace_table
    monkeypatch.setattr(
        quarter_close,
        "replace_table",
        lambda df, path: original_replace_table(df.limit(1), path),
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        quarter_close.close_quarter(
            table(spark, "ledger", LEDGER),
            table(spark, "ledger_corrections", []),
            str(tmp_path),
            AS_OF,
        )
    assert not (tmp_path / "reports").exists()


def test_versions_are_sequential_and_support_point_in_time_queries(spark):
    ledger_df = table(
        spark,
        "ledger",
        [
            posting("8/1/2018", "a", trx_id=i, loaded_at=day(d))
            for i, d in ((1, 1), (1, 2), (None, 3))
        ],
    )
    correction_rows = [
        make_correction(5, 1, "D", day(2)),
        make_correction(6, 1, "U", day(2), amount="b"),
        make_correction(1, 1, "D", day(2, 9)),
        make_correction(2, 1, "U", day(2, 12), amount="c"),
        make_correction(3, 1, "U", day(7), amount="d"),
    ]
    corrections_df = table(spark, "ledger_corrections", correction_rows * 2)
    versions_df = posting_versions(ledger_df, corrections_df)
    assert to_multiset(
        versions_df.select(
            "bal_amt", "correction_id", "valid_from", "valid_to", "ended_by"
        )
    ) == to_multiset(
        [
            ("a", None, day(1), day(2), "U"),
            ("b", 6, day(2), day(2, 9), "D"),
            ("c", 2, day(2, 12), day(7), "U"),
            ("d", 3, day(7), None, None),
            ("a", None, day(3), None, None),
        ]
    )
    for as_of in (day(1), day(2), day(2, 10), day(8)):
        latest_corrections_df = winning_corrections(
            corrections_df.filter(f"corrected_at <= TIMESTAMP_NTZ '{as_of}'")
        )
        expected_df = apply_corrections(
            ledger_df.filter(f"loaded_at <= TIMESTAMP_NTZ '{as_of}'"),
            latest_corrections_df,
        )
        assert to_multiset(ledger_as_of(versions_df, as_of)) == to_multiset(
            expected_df.select("trx_id", *LEDGER_COLUMNS)
        )


def test_unchecked_month_does_not_validate_dates(spark):
    expected = {
        "13/1/2018": "2018M13",
        "x123/4/20189": "2018M12",
        "1/2/3/2018": "2018M02",
        " 1/1/2018": "M00",
        None: None,
    }
    assert evaluate_column_function(spark, unchecked_month, expected) == expected


def test_date_rule_comparison_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(switchover, "_POSTINGS_PER_TASK", 100)
    rows = [posting("2/30/2018", "2", dist_id=n) for n in range(1500)] + [
        posting("2/1/2018", "3")
    ] * 500
    diff_df = switchover.compare_date_rules(table(spark, "ledger", rows))
    assert to_multiset(diff_df) == to_multiset(
        ("2018M02", "US", n, 1, *((501, 1502, 500, 1500) if n == 1 else (1, 2, 0, 0)))
        for n in range(1500)
    )
    assert (
        diff_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 100
    )
