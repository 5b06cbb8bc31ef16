"""Fuzz tests that compare the text parsers against Python's standard library on synthetic input."""

import csv
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import transform

from tallybook.functions.csv_fields import field_text, split_fields
from tallybook.functions.dates import parse_date
from tallybook.functions.money import parse_amount
from tallybook.functions.text import WHITESPACE
from tests.support import evaluate_column_function


def generate_random_texts(*token_lists: list[str], count: int = 8000) -> set[str]:
    """Generate distinct strings by concatenating one random token from each list."""
    rng = random.Random(0)
    return {"".join(map(rng.choice, token_lists)) for _ in range(count)}


def test_parse_date_matches_python_date(spark):
    prefixes = ["", "", "", " ", "\r\n", "\x0b\f", "\xa0", "\x00", "-", "0"]
    numbers = [
        "1",
        "02",
        "2",
        "4",
        "10",
        "12",
        "13",
        "28",
        "29",
        "30",
        "31",
        "0",
        "00",
        "",
        "001",
        "+1",
        "٢",
    ]
    years = [
        "2018",
        "2016",
        "2000",
        "1900",
        "1582",
        "0004",
        "0000",
        "9999",
        "018",
        "-018",
    ]
    suffixes = ["", "", " 1:00", "T", "/", "\n1", "0", "٢", "$1", "\\"]

    def parse_expected(text: str) -> date | None:
        match = re.match(
            r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])", text.lstrip(WHITESPACE)
        )
        try:
            return match and date(int(match[3]), int(match[1]), int(match[2]))
        except ValueError:
            return None

    texts = generate_random_texts(
        prefixes, numbers, ["/"], numbers, ["/", "/", "/", "-"], years, suffixes
    )
    assert evaluate_column_function(spark, parse_date, texts) == {
        text: parse_expected(text) for text in texts
    }


def test_parse_amount_matches_python_decimal(spark):
    padding = ["", "", "", " ", "\t\n", "\x1f", "\xa0"]
    integers = [
        "",
        "0",
        "7",
        "007",
        "9" * 22,
        "1" + "0" * 22,
        "0" * 45 + "1",
        "1,0",
        "٢",
    ]
    fractions = [
        "",
        "",
        ".",
        ".5",
        ".0000005",
        ".00000049",
        ".9999995",
        "." + "3" * 60,
        "..",
    ]
    exponents = [
        "",
        "",
        "",
        "e0",
        "E+3",
        "e-7",
        "e21",
        "e22",
        "e-50",
        "e400",
        "e",
        "e1.5",
        "f",
    ]

    def parse_expected(text: str) -> Decimal | None:
        number = text.strip(WHITESPACE)
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number
        ):
            return None
        amount = Decimal(number).quantize(
            Decimal("1e-6"), ROUND_HALF_UP, Context(prec=500)
        )
        return amount if amount.copy_abs() < 10**22 else None

    texts = generate_random_texts(
        padding, ["", "", "-", "+", "--"], integers, fractions, exponents, padding
    )
    assert evaluate_column_function(spark, parse_amount, texts) == {
        text: parse_expected(text) for text in texts
    }


def test_split_fields_matches_python_csv_reader(spark):
    fields = [
        "",
        "a",
        " a ",
        '"a"',
        '"a,b"',
        '""',
        '""""',
        '"a""b"',
        '",""a"""',
        'a"b',
        "\\",
        "日本",
    ]
    lines = generate_random_texts(
        fields, [","], fields, [","], [*fields, '"cut', '"cut,""off', '"']
    )
    actual = evaluate_column_function(
        spark, lambda line: transform(split_fields(line), field_text), lines
    )
    assert actual == {
        line: [text or None for text in next(csv.reader([line]))] for line in lines
    }
