"""Tests for the date, period, money, report name and CSV field functions. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, transform

from tallybook.functions.csv_fields import field_text, split_fields
from tallybook.functions.dates import date_problem, timestamp_ntz_literal, parse_date
from tallybook.functions.money import format_total, parse_amount
from tallybook.functions.names import parse_report_name, build_report_name
from tallybook.functions.periods import (
    MONTH,
    QUARTER,
    Period,
    month_index,
    period_label,
    previous_period,
)
from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import evaluate_column_function


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_date_reads_leading_month_day_year(spark, either_sql_mode):
    september_5_variants = [
        "9/5/2018",
        "09/05/2018 1:05:00 PM",
        "9/5/2018T10:00",
        " \t9/5/2018",
        "9/5/2018\n10/6/2019",
    ]
    expected = dict.fromkeys(september_5_variants, date(2018, 9, 5))
    expected |= {
        "2/29/2016": date(2016, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
    }
    assert evaluate_column_function(spark, parse_date, expected) == expected


def test_invalid_dates_parse_to_null_with_error_reason(spark, either_sql_mode):
    expected = {
        **dict.fromkeys([None, "", " \t"], "missing"),
        **dict.fromkeys(
            ["2/30/2018", "13/1/2018", "2/29/1900", "0/0/0000", "1/1/0000"],
            "impossible",
        ),
        **dict.fromkeys(
            [
                "9/5/18",
                "2018-09-05",
                "9/5/20181",
                "on 9/5/2018",
                "９/５/２０１８",
                "--",
            ],
            "unreadable",
        ),
    }
    assert set(evaluate_column_function(spark, parse_date, expected).values()) == {None}
    assert evaluate_column_function(spark, date_problem, expected) == expected


def test_parse_amount_accepts_only_decimal_or_scientific_notation(
    spark, either_sql_mode
):
    valid_amounts = {
        " 5 ": "5",
        "+5.": "5",
        "-.5": "-0.5",
        "1.5E+2": "150",
        "0.0000005": "0.000001",
        "1e-99999999": "0",
    }
    invalid_amounts = [
        None,
        "",
        "1,234.50",
        "12,5",
        "(12.50)",
        "12.50 CR",
        "NaN",
        "１２",
        "1e22",
        "1e99999999999",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    assert evaluate_column_function(spark, parse_amount, expected) == expected


def test_format_total_rounds_half_even_and_uses_fixed_point_notation(
    spark, either_sql_mode
):
    formatted_totals = {
        "0": "0.00",
        "0.125": "0.12",
        "0.135": "0.14",
        "2.675": "2.68",
        "-0.125": "-0.12",
        "-0.001": "0.00",
    }
    formatted_totals["12345678901234567890.891"] = "12345678901234567890.89"
    expected = {Decimal(total): text for total, text in formatted_totals.items()} | {
        None: None
    }
    assert (
        evaluate_column_function(spark, format_total, expected, "decimal(38,6)")
        == expected
    )


@pytest.mark.parametrize(
    ("freq", "labels"),
    [
        (MONTH, ["2017M12", "2018M02", "2018M03", "2018M04", "2018M11"]),
        (QUARTER, ["2017Q4", "2017Q4", "2018Q1", "2018Q1", "2018Q3"]),
    ],
)
def test_previous_period_is_consistent_between_spark_and_python(spark, freq, labels):
    days = [
        date(2018, 1, 1),
        date(2018, 3, 31),
        date(2018, 4, 1),
        date(2018, 5, 31),
        date(2018, 12, 31),
    ]
    actual = evaluate_column_function(
        spark, lambda day: period_label(previous_period(day, freq), freq), days, "date"
    )
    assert actual == dict(zip(days, labels))
    assert [Period.before(day, freq).label for day in days] == labels


def test_period_first_and_last_day():
    assert Period.containing(date(2016, 2, 10), MONTH).last_day == date(2016, 2, 29)
    quarter = Period.containing(date(2018, 1, 31), QUARTER).shifted(-1)
    assert (quarter.first_day, quarter.last_day) == (
        date(2017, 10, 1),
        date(2017, 12, 31),
    )


def test_period_label_zero_pads_year_to_four_digits(spark):
    assert evaluate_column_function(
        spark,
        lambda day: period_label(month_index(day), MONTH),
        [date(7, 3, 1)],
        "date",
    ) == {date(7, 3, 1): "0007M03"}


@pytest.mark.parametrize(
    ("prefix", "period", "run_time", "name"),
    [
        (
            None,
            "2018M09",
            datetime(2018, 10, 5, 14, 3, 9, 7000),
            "BAL_Range_MONTH-2018M09_10.05.2018-140309.007",
        ),
        (
            "a_b c",
            "2016Q3..2017Q2",
            DST_GAP_TIMESTAMP,
            "a_b c_Range_QUARTER-2016Q3..2017Q2_03.11.2018-023000.999",
        ),
    ],
)
def test_report_name_round_trip(spark, prefix, period, run_time, name):
    name_col = build_report_name(
        lit(prefix).cast("string"),
        lit("Range"),
        lit(period),
        timestamp_ntz_literal(run_time),
    )
    actual_name, parsed_fields = (
        spark.range(1).select(name_col, parse_report_name(name_col)).first()
    )
    assert actual_name == name
    assert tuple(parsed_fields) == (
        prefix or "BAL",
        "Range",
        period,
        run_time.replace(microsecond=int(name[-3:]) * 1000),
    )


def test_split_fields_splits_on_unquoted_commas(spark):
    expected = {
        "a,,b,": ["a", None, "b", None],
        '"a,b", c ,""': ["a,b", " c ", None],
        '"say ""no""",x': ['say "no"', "x"],
        'a,"cut, off': ["a", "cut, off"],
        '"' + "long, " * 5000 + '",z': ["long, " * 5000, "z"],
    }
    assert (
        evaluate_column_function(
            spark, lambda line: transform(split_fields(line), field_text), expected
        )
        == expected
    )
