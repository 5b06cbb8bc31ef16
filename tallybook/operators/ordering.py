"""Sort order of report lines: country, balance type, distributor, all ascending with nulls first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import StringType

from tallybook.columns import BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.money import parse_amount
from tallybook.operators.running import with_running_sums


def with_sort_keys(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return ``lines`` with any required sort key columns added, and the column names to sort by.

    String ids sort numerically, so 20 precedes 100; non-numeric ids come last.
    The keys are precomputed as columns because Spark would re-evaluate a sort expression on every comparison.
    """
    sort_cols = [COUNTRY]
    for name in (BALANCE_TYPE, DISTRIBUTOR):
        if isinstance(lines.schema[name].dataType, StringType):
            non_numeric_col = f"_{name}_is_word"
            value_col = f"_{name}_value"
            lines = lines.withColumn(value_col, parse_amount(col(name)))
            lines = lines.withColumn(
                non_numeric_col, isnotnull(name) & isnull(value_col)
            )
            sort_cols += [non_numeric_col, value_col]
        sort_cols.append(name)
    return lines, sort_cols


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based position of each line in the output file of a single report."""
    keyed_lines, sort_cols = with_sort_keys(lines)
    return with_running_sums(keyed_lines, [], sort_cols, {"line_no": lit(1)}).select(
        *lines.columns, "line_no"
    )
