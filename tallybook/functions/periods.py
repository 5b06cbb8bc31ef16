"""Calendar months and quarters.

Periods are compared by their *month index*, ``year * 12 + month - 1``, which works for both months and
quarters. Labels such as ``2018M09`` and ``2018Q3`` are generated only for display, after aggregation.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, lpad, make_date, when

MONTH = "month"
QUARTER = "quarter"
MONTHS_PER_PERIOD = {MONTH: 1, QUARTER: 3}


@dataclass(frozen=True)
class Period:
    """A calendar month or quarter, used as a job parameter."""

    freq: str
    first_month: int

    @classmethod
    def containing(cls, day: date, freq: str) -> Period:
        month = day.year * 12 + day.month - 1
        return cls(freq, month - month % MONTHS_PER_PERIOD[freq])

    @classmethod
    def before(cls, day: date, freq: str) -> Period:
        """Return the last complete period as of ``day``."""
        return cls.containing(day, freq).shifted(-1)

    def shifted(self, periods: int) -> Period:
        return Period(
            self.freq, self.first_month + periods * MONTHS_PER_PERIOD[self.freq]
        )

    @property
    def last_month(self) -> int:
        return self.first_month + MONTHS_PER_PERIOD[self.freq] - 1

    @property
    def first_day(self) -> date:
        year, month = divmod(self.first_month, 12)
        return date(year, month + 1, 1)

    @property
    def last_day(self) -> date:
        year, month = divmod(self.last_month, 12)
        return date(year, month + 1, calendar.monthrange(year, month + 1)[1])

    @property
    def label(self) -> str:
        year, month = divmod(self.first_month, 12)
        return (
            f"{year:04d}M{month + 1:02d}"
            if self.freq == MONTH
            else f"{year:04d}Q{month // 3 + 1}"
        )


def month_index(day: Column | str) -> Column:
    """Return the month index of a date or timestamp."""
    return F.year(day) * 12 + F.month(day) - 1


def year_of(month: Column) -> Column:
    return floor(month / 12).cast("int")


def first_day_of(month: Column) -> Column:
    return make_date(year_of(month), month % 12 + 1, lit(1))


def months_per_period(freq: Column | str) -> Column:
    """Return the period length in months. Here and below, ``freq`` is ``MONTH``, ``QUARTER`` or a column of them."""
    return (
        lit(MONTHS_PER_PERIOD[freq])
        if isinstance(freq, str)
        else when(freq == MONTH, 1).otherwise(3)
    )


def period_start(month: Column, freq: Column | str) -> Column:
    """Return the first month index of the period containing ``month``."""
    return month - month % months_per_period(freq)


def previous_period(day: Column | str, freq: Column | str) -> Column:
    """Return the first month index of the last complete period as of ``day``."""
    return period_start(month_index(day), freq) - months_per_period(freq)


def period_label(month: Column, freq: Column | str) -> Column:
    """Return the label of the period containing ``month``."""
    if not isinstance(freq, str):
        return when(freq == MONTH, period_label(month, MONTH)).otherwise(
            period_label(month, QUARTER)
        )
    year = lpad(year_of(month).cast("string"), 4, "0")
    if freq == MONTH:
        return concat(year, lit("M"), lpad((month % 12 + 1).cast("string"), 2, "0"))
    return concat(year, lit("Q"), (floor(month % 12 / 3) + 1).cast("string"))


def window_label(lo_month: Column, hi_month: Column, freq: Column | str) -> Column:
    """Return a label such as ``2018M04`` for a single-period window or ``2018M04..2018M06`` for a longer one."""
    first = period_label(lo_month, freq)
    last = period_label(hi_month, freq)
    return when(hi_month - lo_month < months_per_period(freq), first).otherwise(
        concat(first, lit(".."), last)
    )


def in_month_range(
    day: Column, first_month: int | None = None, last_month: int | None = None
) -> Column:
    """Check whether ``day`` falls in the inclusive month range. An omitted bound leaves that side unbounded.

    The predicate compares the date directly, so it can be pushed down to the scan of a table with typed dates.
    """
    predicate = day.isNotNull()
    if first_month is not None:
        predicate &= day >= first_day_of(lit(first_month))
    if last_month is not None:
        predicate &= day < first_day_of(lit(last_month + 1))
    return predicate
