"""Line-level CSV parsing, for files whose columns must be resolved from each file's own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallybook.functions.text import strip

# Values must round-trip unchanged: whitespace is preserved, and a quote is escaped by doubling it.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a comma and the field after it. An unterminated quote extends to the end of the line.
FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split ``line`` into raw fields, preserving quotes and empty fields, including trailing ones."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def without_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_line_fields(line: Column) -> Column:
    """Split a raw line into fields, ignoring a trailing carriage return. Returns null for a blank line."""
    return when(strip(line) != "", split_fields(without_return(line)))


def field_text(field: Column) -> Column:
    """Unquote a field without trimming it. Returns null for an empty field."""
    unquoted = replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_header(header: Column) -> Column:
    """Parse a header line into lowercase column names."""
    return transform(split_fields(lower(header)), field_text)
