"""Monetary expressions. Amounts are summed as exact decimals and rounded once, on output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, when

from tallybook.columns import AMOUNT_TYPE, CENTS_TYPE
from tallybook.functions.text import EXPONENT_PATTERN, NUMBER_PATTERN


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as an amount in plain or scientific notation. Returns null if it is malformed or overflows.

    Separators, parentheses and suffixes are rejected on purpose: ``1,234`` is ambiguous.
    """
    amount = text.try_cast(AMOUNT_TYPE)
    # Short-circuit tiny values: a decimal cast would expand every digit of 1e-99999999 only to round it to zero.
    scientific = when(F.abs(text.try_cast("double")) < 1e-7, 0).otherwise(amount)
    return when(text.rlike(rf"^\s*{NUMBER_PATTERN}\s*\z"), amount).when(
        text.rlike(rf"^\s*{NUMBER_PATTERN}{EXPONENT_PATTERN}\s*\z"), scientific
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null ``amount`` with zero."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``condition``, or zero if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(
        F.sum(amount if condition is None else when(condition, amount))
    )


def round_to_cents(total: Column | str) -> Column:
    """Round ``total`` half-even to two decimal places."""
    return bround(total, 2).cast(CENTS_TYPE)


def format_total(total: Column | str) -> Column:
    """Format ``total`` for a report: two decimal places, no separators, never ``-0.00``. Nulls are preserved."""
    return bround(total, 2).cast("string")
