"""Text helpers. "Whitespace" and "digit" always refer to ASCII characters."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, xxhash64

WHITESPACE = " \t\n\x0b\f\r"

# A plain number: optional sign, digits with an optional decimal point. EXPONENT_PATTERN may follow it.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
EXPONENT_PATTERN = r"[eE][+-]?\d++"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def normalized_memo_hash(memo: Column) -> Column:
    """Hash the full memo text after normalization, so that "Order #12" and "order #7" have the same hash."""
    return xxhash64(strip(regexp_replace(lower(memo), r"[#\d\s]+", " ")))
