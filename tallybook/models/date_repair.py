"""Impute months for undated postings so that their amounts can be included in reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    upper,
    when,
)

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.periods import MONTH, month_index, period_label
from tallybook.operators.postings import with_amount, with_date
from tallybook.operators.running import SLICE_COLUMN, slice_by_range
from tallybook.storage.scratch import materialize

_MONTH_NAMES = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]


def propose_months(ledger: DataFrame) -> DataFrame:
    """Return one row per undated posting, with a ``proposed_month`` and the evidence for it.

    Three signals are used: the leniently parsed date string, the nearest dated postings by ``trx_id`` on either
    side, and the load month. ``basis`` names the first matching rule:

    - ``text``: the string contains a valid date in another format, and a neighbour or the load month agrees with it;
    - ``neighbours``: both neighbours are in the same month;
    - ``text``: the string contains a valid date that no other signal confirms;
    - ``nearest``: the month of the nearer neighbour, unless it is after the load month;
    - ``arrival``: the month of ``loaded_at``.

    ``votes`` is the number of signals that agree with the proposal, from 1 to 3.
    """
    parsed_df = with_date(ledger)
    undated_df = materialize(
        parsed_df.filter(isnull("trx_date")).select(
            "trx_id", "trx_dt", *ACCOUNT_KEYS, "bal_amt", "loaded_at"
        )
    )
    text_month = col("text_month")
    load_month = month_index("loaded_at")
    prev_month = col("before.month")
    next_month = col("after.month")
    trx_id = col("trx_id").cast("decimal(20,0)")
    prev_is_nearer = next_month.isNull() | (
        trx_id - col("before.id") <= col("after.id") - trx_id
    )
    nearest_month = when(prev_is_nearer, prev_month).otherwise(next_month)
    rules = [
        ("text", text_month.isin(prev_month, next_month, load_month), text_month),
        ("neighbours", prev_month == next_month, prev_month),
        ("text", text_month.isNotNull(), text_month),
        ("nearest", nearest_month <= load_month, nearest_month),
        ("arrival", lit(True), load_month),
    ]
    candidates = (
        when(condition, struct(lit(basis).alias("basis"), month.alias("month")))
        for basis, condition, month in rules
    )
    proposed_month = col("choice.month")
    votes = (
        proposed_month == text_month,
        proposed_month.isin(prev_month, next_month),
        proposed_month == load_month,
    )
    return (
        with_amount(undated_df)
        .withColumn(
            "text_month",
            month_index(
                _parse_date_lenient(col("trx_dt").cast("string"), F.year("loaded_at"))
            ),
        )
        .join(_find_dated_neighbours(parsed_df), "trx_id", "left")
        .withColumn("choice", coalesce(*candidates))
        .select(
            "trx_id",
            "trx_dt",
            *ACCOUNT_KEYS,
            "amount",
            "loaded_at",
            period_label(proposed_month, MONTH).alias("proposed_month"),
            "choice.basis",
            sum(vote.eqNullSafe(True).cast("int") for vote in votes).alias("votes"),
        )
    )


def _find_dated_neighbours(df: DataFrame) -> DataFrame:
    """For each id with an undated row, return the nearest dated ids ``before`` and ``after`` it, with their months.

    An id that also has a dated row is its own neighbour on both sides.
    """
    ids_df = (
        df.filter(isnotnull("trx_id"))
        .groupBy("trx_id")
        .agg(
            F.min("month_index").alias("month"),
            bool_or(isnull("trx_date")).alias("undated"),
        )
    )
    sliced_df = slice_by_range(ids_df, ["trx_id"])
    dated_id = when(isnotnull("month"), struct(col("trx_id").alias("id"), "month"))

    # Carry the nearest preceding and following dated ids across slice boundaries. This needs only two ids per slice.
    slice_bounds_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.min(dated_id).alias("first"), F.max(dated_id).alias("last")
    )
    preceding_window = Window.partitionBy(lit(0)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_neighbours_df = slice_bounds_df.select(
        SLICE_COLUMN,
        F.max("last")
        .over(preceding_window.orderBy(SLICE_COLUMN))
        .alias("before_slice"),
        F.min("first")
        .over(preceding_window.orderBy(desc(SLICE_COLUMN)))
        .alias("after_slice"),
    )
    slice_window = Window.partitionBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        sliced_df.withColumn(
            "before",
            last(dated_id, ignorenulls=True).over(slice_window.orderBy("trx_id")),
        )
        .withColumn(
            "after",
            last(dated_id, ignorenulls=True).over(slice_window.orderBy(desc("trx_id"))),
        )
        .filter("undated")
        .join(broadcast(slice_neighbours_df), SLICE_COLUMN)
        .select(
            "trx_id",
            *(
                coalesce(side, f"{side}_slice").alias(side)
                for side in ("before", "after")
            ),
        )
    )


def _parse_date_lenient(text: Column, load_year: Column) -> Column:
    """Extract a valid date from anywhere in ``text``, e.g. 2018-09-05, 9/5/2018, 9/5/18, 25/9/2018 or 05-SEP-18."""

    def extract_groups(pattern: str) -> list[Column]:
        return [regexp_extract(upper(text), pattern, group) for group in (1, 2, 3)]

    def try_make_date(year: Column, month: Column, day: Column) -> Column:
        # Expand a two-digit year to the latest matching year that is at most one year after the load year.
        max_year = load_year + 1
        expanded_year = (max_year - pmod(max_year - year.try_cast("int"), 100)).cast(
            "string"
        )
        year = when(length(year) == 2, expanded_year).otherwise(year)
        return when(
            ~year.isin("", "0000"), concat_ws("-", year, month, day).try_cast("date")
        )

    first, second, year = extract_groups(
        r"(?<!\d)(\d\d?)[/.](\d\d?)[/.](\d{4}|\d\d(?!\d))"
    )
    day, month_name, named_month_year = extract_groups(
        r"(?<!\d)(\d\d?)[- ]([A-Z]{3})[A-Z]*[- ](\d{4}|\d\d(?!\d))"
    )
    return coalesce(
        try_make_date(*extract_groups(r"(?<!\d)(\d{4})[-/](\d\d?)[-/](\d\d?)(?!\d)")),
        try_make_date(year, first, second),
        try_make_date(year, second, first),
        try_make_date(
            named_month_year,
            array_position(lit(_MONTH_NAMES), month_name).cast("string"),
            day,
        ),
    )
