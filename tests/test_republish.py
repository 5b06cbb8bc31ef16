"""Tests for publishing new versions of only the reports that have changed."""

import re
from datetime import datetime
from decimal import Decimal
from functools import partialmethod

import pytest

from tallybook.cli import main
from tallybook.jobs.report_run import ReportSet
from tallybook.jobs.republish import republish_changed
from tallybook.operators.editions import find_changed_periods, build_version_history
from tallybook.sinks.report_folders import REPORT_FILE, WriteStopped
from tallybook.sources.published import list_published_reports, read_report_lines
from tests.support import (
    REPORT_HEADER,
    to_multiset,
    get_physical_plan,
    posting,
    read_report_files,
    table,
    read_visible_files,
    write_files,
    write_tables,
)

RUN_TIME = datetime(2019, 2, 1, 6, 0, 0, 999)


def folder(month: int, run_date: str = "02.01.2019", prefix: str = "BAL") -> str:
    return f"{prefix}_all_MONTH-2018M{month:02d}_{run_date}-060000.000"


def edition(folder_name: str, *lines: str, finished: bool = True) -> dict[str, str]:
    marker = {f"{folder_name}/_SUCCESS": ""} if finished else {}
    return {
        f"{folder_name}/{REPORT_FILE}": "\n".join([REPORT_HEADER, *lines, ""]),
        **marker,
    }


def test_compares_each_month_with_latest_completed_version(spark, tmp_path, address):
    output_dir = tmp_path / "out"
    # Lexicographically, the December timestamp sorts after the one from the following January.
    older_date = "12.31.2018"
    newer_date = "01.15.2019"
    write_files(
        output_dir,
        edition(folder(1, older_date), "spoilt on purpose")
        | edition(folder(1, newer_date), ",1,1,", '"",1,1,1.00')
        | edition(folder(2, older_date), "US,1,1,2.00")
        | edition(folder(2, newer_date), "US,1,1,9.00")
        | edition(folder(3, newer_date), "US,1,1,3.00", finished=False)
        | edition(folder(4, newer_date, prefix="OTHER"), "US,1,1,4.00")
        | edition(folder(5, newer_date), "US,1,1,5.00", "US,2,1,5.00")
        | edition(folder(6, newer_date), "US,1,1,6.00"),
    )
    files_before = read_visible_files(output_dir)
    rows = [
        posting("1/1/2018", "x", country=None),
        posting("1/1/2018", "1.004", country=""),
    ]
    rows += [posting(f"{month}/1/2018", str(month)) for month in range(2, 6)]
    ledger_path = address(write_tables(tmp_path, {"ledger": rows}) + "/ledger.parquet")

    main(
        [
            "republish",
            "--input",
            ledger_path,
            "--output",
            address(output_dir),
            "--run-time",
            RUN_TIME.isoformat(),
        ]
    )
    new_reports = {
        name: lines
        for name, lines in read_report_files(output_dir).items()
        if "02.01.2019" in name
    }
    assert new_reports == {
        folder(month): [f"US,1,1,{month}.00"] for month in range(2, 6)
    } | {folder(6): []}
    files_after = read_visible_files(output_dir)
    assert files_before.items() <= files_after.items()

    main(
        [
            "republish",
            "--input",
            ledger_path,
            "--output",
            address(output_dir),
            "--run-time",
            "2019-02-02",
        ]
    )
    assert read_visible_files(output_dir) == files_after


def test_restart_completes_interrupted_run(spark, tmp_path, monkeypatch):
    ledger_df = table(
        spark, "ledger", [posting(f"{month}/1/2018") for month in range(1, 13)]
    )
    with monkeypatch.context() as patch, pytest.raises(WriteStopped):
        patch.setattr(
            ReportSet,
            "write",
            partialmethod(ReportSet.write, stop=lambda name: "M07" in name),
        )
        republish_changed(ledger_df, str(tmp_path), RUN_TIME)
    completed_mtimes = {
        name: (tmp_path / name / REPORT_FILE).stat().st_mtime_ns
        for name in read_report_files(tmp_path)
    }
    assert 0 < len(completed_mtimes) < 12

    republish_changed(ledger_df, str(tmp_path), RUN_TIME)
    assert read_report_files(tmp_path) == {
        folder(month): ["US,1,1,1.00"] for month in range(1, 13)
    }
    assert {
        name: (tmp_path / name / REPORT_FILE).stat().st_mtime_ns
        for name in completed_mtimes
    } == completed_mtimes


def test_line_counts_as_changed_unless_present_in_previous_version(spark, tmp_path):
    output_dir = write_files(
        tmp_path,
        edition(folder(1, "12.01.2018"), "US,1,1,1.00", "US,2,1,", "US,3,1,3.00")
        | edition(folder(1, "01.01.2019"), "US,1,1,1.50", "US,2,1,")
        | edition(folder(1, "02.01.2019"), "US,1,1,1.50", "US,2,1,2.00", "US,3,1,3.00")
        | edition(folder(1, "03.01.2019")),
    )
    history_df = build_version_history(
        list_published_reports(spark, output_dir), read_report_lines(spark, output_dir)
    ).orderBy("run_at")
    metrics = history_df.select(
        "line_count", "changed_lines", "sum_of_totals"
    ).collect()
    assert metrics == [
        (3, 3, 4),
        (2, 1, Decimal("1.5")),
        (3, 2, Decimal("6.5")),
        (0, 0, 0),
    ]


def test_detects_all_change_types_without_shuffling_report_lines(spark):
    schema = "period string, trx_iso_cntry_cd string, dist_id string, bal_type_id string, total string"
    lines = [
        ("US", "1", None, "1.00"),
        ("US", "12", "3", "2.00"),
        (None, "4", "1", None),
    ]
    previous_versions = {
        "reordered": lines[::-1],
        "null moved": [("US", None, "1", "1.00"), *lines[1:]],
        "digit moved": [lines[0], ("US", "1", "23", "2.00"), lines[2]],
        "totals swapped": [
            ("US", "1", None, "2.00"),
            ("US", "12", "3", "1.00"),
            lines[2],
        ],
        "empty country": [*lines[:2], ("", "4", "1", None)],
        "zero total": [*lines[:2], (None, "4", "1", "0.00")],
        "line added": lines[1:],
        "line gone": [*lines, (None, None, None, None)],
        "first edition": [],
    }
    current_df = spark.createDataFrame(
        [(period, *line) for period in previous_versions for line in lines], schema
    )
    previous_df = spark.createDataFrame(
        [
            (period, *line)
            for period, period_lines in previous_versions.items()
            for line in period_lines
        ],
        schema,
    )
    changed_df = find_changed_periods(current_df, previous_df)
    assert not re.search("Exchange.*dist_id", get_physical_plan(changed_df))
    assert to_multiset(changed_df) == to_multiset(
        (period,) for period in previous_versions if period != "reordered"
    )


def test_history_separates_series_with_special_characters_in_prefix(
    spark, tmp_path, address
):
    files = {}
    prefixes = ["BAL", "a+b", "a b+c%20", "é"]
    for prefix in prefixes:
        files |= edition(folder(1, "12.01.2018", prefix), "US,1,1,1.00")
        files |= edition(folder(1, "01.01.2019", prefix), "US,1,1,1.00", "US,2,1,")
    output_dir = address(write_files(tmp_path, files))
    history_df = build_version_history(
        list_published_reports(spark, output_dir), read_report_lines(spark, output_dir)
    )
    assert to_multiset(
        history_df.select("prefix", "line_count", "changed_lines")
    ) == to_multiset(
        (prefix, line_count, 1) for prefix in prefixes for line_count in (1, 2)
    )
