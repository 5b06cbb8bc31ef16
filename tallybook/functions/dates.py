"""Helpers for parsing raw posting dates and building timezone-naive timestamps."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, when

from tallybook.functions.text import strip

# Month/day/year at the start of the text. Whitespace may precede it; anything but a digit may follow.
DATE_PATTERN = r"\s*(\d\d?)/(\d\d?)/(\d{4})(?!\d)"


def parse_date(text: Column) -> Column:
    """Parse the date at the start of ``text``. Returns null unless it is a valid date in the years 0001 to 9999."""
    # Rewriting to year-month-day lets a plain cast validate the date, with no time zone involved.
    iso_date = regexp_replace(text, rf"(?s)^(?:{DATE_PATTERN}(?<!0000))?.*", "$3-$1-$2")
    return nullif(iso_date, lit("--")).try_cast("date")


def date_problem(text: Column) -> Column:
    """Classify a date parse failure as ``missing``, ``impossible`` (invalid date) or ``unreadable`` (bad format)."""
    return (
        when(text.isNull() | (strip(text) == ""), "missing")
        .when(text.rlike(f"^{DATE_PATTERN}"), "impossible")
        .otherwise("unreadable")
    )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal; a plain ``lit`` would interpret it in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
