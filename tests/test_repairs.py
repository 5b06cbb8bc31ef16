"""Tests for proposed repairs to malformed values and for delivery checks. The corrupt data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tallybook.operators.deliveries import parse_stored_deliveries, with_layout
from tallybook.operators.delivery_checks import completeness, find_overdue_deliveries
from tallybook.operators.repairs import find_malformed_countries, propose_amounts
from tests.support import to_multiset, posting, table

HEADER = "TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT\n"
LINE = "1/1/2018,US,1,1,5\n"


def test_proposes_amount_only_when_unambiguous(spark):
    proposed = {
        "1,234.50": "1234.5",
        "-1.234,5": "-1234.5",
        "0,140": "0.14",
        "(12.50)": "-12.5",
        " 12.5 cr": "12.5",
    }
    expected = {
        text: ("proposed", Decimal(amount)) for text, amount in proposed.items()
    }
    expected |= {"1,234": ("ambiguous", None)} | dict.fromkeys(
        ["", "NaN", "-5 CR", "12,34.5"], ("unknown", None)
    )
    ledger_df = table(
        spark, "ledger", [posting(None, text) for text in [*expected, "12.50", None]]
    )
    assert {
        row.bal_amt: (row.status, row.proposed_amount)
        for row in propose_amounts(ledger_df).collect()
    } == expected


def test_reports_malformed_countries_with_merged_total(spark):
    amounts = {"US": "100", "us": "10", "US ": "1", "jp": "5", None: "7"}
    ledger_df = table(
        spark,
        "ledger",
        [
            posting(None, text, country=key, dist_id=None)
            for key, text in amounts.items()
        ],
    )
    malformed_df = find_malformed_countries(ledger_df).select(
        "trx_iso_cntry_cd", "proper_country", "proper_total", "merged_total"
    )
    assert to_multiset(malformed_df) == to_multiset(
        [("us", "US", 100, 111), ("US ", "US", 100, 111), ("jp", "JP", None, 5)]
    )


def test_completeness_uses_trailer_and_falls_back_to_last_line(spark):
    bodies = {
        "confirmed": LINE + HEADER + LINE + "2 rows exported",
        "miscounted": LINE + "2 rows exported\r\n",
        "cut_off": LINE + "1/1/2018,U",
        "unconfirmed": "1/1/2018,U\n" + LINE.strip(),
    }
    files = [
        (f"{verdict}.csv", datetime(2018, 1, 1), HEADER + body)
        for verdict, body in bodies.items()
    ]
    result_df = completeness(
        with_layout(parse_stored_deliveries(table(spark, "landing_files", files)))
    )
    assert {row.file_path: row.verdict for row in result_df.collect()} == {
        f"{name}.csv": name for name in bodies
    }


def test_done_marker_is_overdue_after_one_day_and_future_markers_are_ignored(spark):
    markers = {
        "prompt": datetime(2018, 1, 2),
        "late": datetime(2018, 1, 4, 23),
        "future": datetime(2018, 2, 1),
    }
    files = [
        (f"{name}.csv", datetime(2018, 1, 1), HEADER + LINE * 2) for name in markers
    ]
    files += [
        (f"{name}.csv.done", marked_at, "") for name, marked_at in markers.items()
    ]
    overdue_df = find_overdue_deliveries(
        table(spark, "landing_files", files), date(2018, 1, 11)
    ).drop("modified_at")
    assert to_multiset(overdue_df) == to_multiset(
        [("late.csv", markers["late"], 3, 2, 10), ("future.csv", None, 10, 2, 10)]
    )
