"""Tests for range expression parsing and run option validation."""

import itertools
import random
from datetime import datetime

from tallybook.jobs.report_run import ReportOptions
from tallybook.operators.ranges import (
    RangeItem,
    merge_overlapping_items,
    distinct_windows,
    parse_request_items,
    parse_valid_items,
)
from tallybook.operators.reports import parse_range
from tallybook.operators.runs import validate_runs
from tests.support import to_multiset, get_physical_plan, table


def requests(spark, expressions):
    return spark.createDataFrame(
        [(text, text) for text in expressions], "request string, range_expr string"
    )


def test_valid_items_expand_to_distinct_windows(spark):
    expected = {
        "2017M11-2018M01": {"2017M11", "2017M12", "2018M01"},
        "2017Q4-2018Q1": {"2017Q4", "2018Q1"},
        "2018M04..2018M04": {"2018M04"},
        "2018M4": {"2018M04"},
        "2018M1..2018M3, 2018Q1": {"2018M01..2018M03", "2018Q1"},
        "2018Q1,\t2018Q01 ,2018Q1-2018Q1": {"2018Q1"},
        "junk, 2018Q2,": {"2018Q2"},
    }
    windows = distinct_windows(requests(spark, expected)).collect()
    assert sorted((w.request, w.period) for w in windows) == sorted(
        (r, p) for r in expected for p in expected[r]
    )
    for range_expr, labels in expected.items():
        assert {
            label
            for item in parse_range(spark, range_expr)
            for label in item.window_labels()
        } == labels


def test_range_has_no_length_limit(spark):
    assert distinct_windows(requests(spark, ["0000M01-9999M12"])).count() == 120_000


def test_overlapping_ranges_are_merged_before_expansion(spark):
    requests_df = requests(
        spark, [",".join(f"{year}M01-{year + 99}M12" for year in range(1900, 2000))]
    )
    assert (
        sum(
            item.hi_month - item.lo_month + 1
            for item in merge_overlapping_items(requests_df).collect()
        )
        == 199 * 12
    )
    windows_df = distinct_windows(requests_df)
    assert "Exchange" not in get_physical_plan(windows_df)
    assert sorted(window.lo_month for window in windows_df.collect()) == list(
        range(1900 * 12, 2099 * 12)
    )


def test_merged_items_yield_same_windows_as_unmerged_items(spark):
    rng = random.Random(0)

    def generate_item() -> str:
        unit, max_number = rng.choice([("M", 13), ("Q", 5)])
        first, last = (
            f"{rng.choice([2017, 2018])}{unit}{rng.randint(1, max_number)}"
            for _ in range(2)
        )
        return rng.choice(
            [
                first,
                f"{first}-{last}",
                f"{first}..{last}",
                f"{first}..{first}",
                "2017Q1..2018Q1",
                "",
            ]
        )

    requests_df = requests(
        spark,
        {
            ",".join(generate_item() for _ in range(rng.randrange(12)))
            for _ in range(500)
        }
        | {None},
    )
    items = (
        parse_valid_items(requests_df).select("request", *RangeItem._fields).collect()
    )
    expected = {
        (request, label)
        for request, *item in items
        for label in RangeItem(*item).window_labels()
    }
    assert to_multiset(
        distinct_windows(requests_df).select("request", "period")
    ) == to_multiset(expected)


def test_invalid_items_report_rejection_reason(spark):
    expected = {
        **dict.fromkeys(
            ["2018M13", "2018M00", "2018Q5", "2018M99-2018M01"], "out_of_range"
        ),
        **dict.fromkeys(["2018M06-2018M01", "2018Q3..2018Q1"], "reversed"),
        **dict.fromkeys(
            ["2018M01-2018Q2", "2018m01", "", "2018M01to2018M03", "2018M01 - 2018M03"],
            "malformed",
        ),
    }
    items = parse_request_items(requests(spark, expected)).collect()
    assert {item.request: item.status for item in items} == expected
    assert {(item.form, item.freq, item.lo_month, item.hi_month) for item in items} == {
        (None, None, None, None)
    }


def test_run_table_validation_matches_single_run_validation(spark):
    combinations = list(
        itertools.product(
            [None, "", "LAST", "all", "last "],
            [None, "Month", "week"],
            [None, "2018Q1"],
        )
    )
    runs = [
        (run_id, "in", "out", *options, None, datetime(2018, 1, 1))
        for run_id, options in enumerate(combinations)
    ]

    def is_valid(options) -> bool:
        try:
            return bool(ReportOptions(*options))
        except ValueError:
            return False

    validated_runs = (
        validate_runs(table(spark, "report_runs", runs)).orderBy("run_id").collect()
    )
    assert [run.status == "ok" for run in validated_runs] == [
        is_valid(options) for options in combinations
    ]
