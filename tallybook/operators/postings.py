"""Parse raw ledger rows into *postings*: rows with a ``trx_date``, a ``month_index`` and an ``amount``.

``trx_dt`` and ``bal_amt`` may be raw strings or already typed. Rows are never deduplicated.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallybook.columns import AMOUNT_TYPE, MONTH_PARTITION, SUM_TYPE
from tallybook.frames import any_of, optimizer_barrier
from tallybook.functions.dates import date_problem, parse_date
from tallybook.functions.money import parse_amount
from tallybook.functions.periods import (
    MONTH,
    QUARTER,
    Period,
    in_month_range,
    month_index,
    period_label,
)

# Inclusive (first, last) month indexes. None means unbounded on that side.
MonthSpan = tuple[int | None, int | None]

# Maximum number of years for which date strings are prefiltered by substring match before parsing.
_YEARS_SEARCHED = 3

# Maximum number of spans that get their own range predicate. Above this, the inner spans use an IN filter.
_MAX_SPAN_PREDICATES = 16


def with_amount(ledger: DataFrame) -> DataFrame:
    """Add ``amount``, which is null if ``bal_amt`` cannot be parsed."""
    raw = col("bal_amt")
    data_type = ledger.schema["bal_amt"].dataType
    if data_type.simpleString() == SUM_TYPE:
        # Skip the cast: a brought-forward balance may overflow the type used for individual amounts.
        return ledger.withColumn("amount", raw)
    is_numeric = isinstance(data_type, NumericType)
    return ledger.withColumn(
        "amount",
        (
            raw.try_cast(AMOUNT_TYPE)
            if is_numeric
            else optimizer_barrier(parse_amount(raw))
        ),
    )


def with_date(ledger: DataFrame) -> DataFrame:
    """Add ``trx_date`` and ``month_index``. Both are null for an *undated* row, whose date is missing or invalid."""
    raw = col("trx_dt")
    trx_date = (
        raw.cast("date")
        if _has_typed_dates(ledger)
        else optimizer_barrier(parse_date(raw))
    )
    return ledger.withColumn("trx_date", trx_date).withColumn(
        "month_index", month_index("trx_date")
    )


def to_postings(ledger: DataFrame) -> DataFrame:
    """Convert every ledger row to a posting, including undated rows."""
    return with_amount(with_date(ledger))


def filter_by_month_range(
    ledger: DataFrame, first_month: int | None = None, last_month: int | None = None
) -> DataFrame:
    """Return the rows dated within an inclusive month range. Either or both bounds may be omitted."""
    return filter_by_spans(ledger, [(first_month, last_month)])


def filter_by_spans(ledger: DataFrame, spans: Iterable[MonthSpan]) -> DataFrame:
    """Return the rows dated in any of ``spans``, pruning other partitions if the table is partitioned by month."""
    spans = merge_spans(spans)
    dated = with_date(_prefilter_scan(ledger, spans))
    trx_date = col("trx_date")
    if len(spans) <= _MAX_SPAN_PREDICATES:
        return dated.filter(any_of([in_month_range(trx_date, *span) for span in spans]))
    first, *inner, last = spans
    in_spans = (
        in_month_range(trx_date, *first)
        | col("month_index").isin(_expand_spans(inner))
        | in_month_range(trx_date, *last)
    )
    return dated.filter(in_month_range(trx_date, first[0], last[1]) & in_spans)


def merge_spans(spans: Iterable[MonthSpan]) -> list[MonthSpan]:
    """Merge overlapping and adjacent spans, and return them in ascending order."""
    merged: list[list] = []
    for first, last in sorted(
        (-math.inf if lo is None else lo, math.inf if hi is None else hi)
        for lo, hi in spans
    ):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [
        (None if math.isinf(first) else first, None if math.isinf(last) else last)
        for first, last in merged
    ]


def dated_postings(
    ledger: DataFrame, first_month: int | None = None, last_month: int | None = None
) -> DataFrame:
    """Return the rows dated within an inclusive month range, with ``amount`` parsed."""
    return with_amount(filter_by_month_range(ledger, first_month, last_month))


def with_periods(ledger: DataFrame) -> DataFrame:
    """Add ``trx_date`` and the labels ``month`` and ``quarter``."""
    labels = {freq: period_label(col("month_index"), freq) for freq in (MONTH, QUARTER)}
    return with_date(ledger).withColumns(labels).drop("month_index")


def undated_rows(ledger: DataFrame) -> DataFrame:
    """Return the original rows whose date cannot be parsed, with a ``reason``. All reports exclude these rows."""
    undated = with_date(ledger).filter(col("trx_date").isNull())
    return undated.select(
        *ledger.columns, date_problem(col("trx_dt").cast("string")).alias("reason")
    )


def select_postings(
    ledger: DataFrame, selections: Mapping[str, MonthSpan]
) -> DataFrame:
    """Select postings for several named month spans in one scan, with one row per posting and matching ``selection``."""
    postings = with_amount(filter_by_spans(ledger, selections.values()))
    labels = [
        when(in_month_range(col("trx_date"), *span), name)
        for name, span in selections.items()
    ]
    return postings.withColumn("selection", explode(array(*labels))).filter(
        col("selection").isNotNull()
    )


def _prefilter_scan(ledger: DataFrame, spans: Sequence[MonthSpan]) -> DataFrame:
    """Drop rows that cannot fall within ``spans``, using cheap predicates that can be pushed down to the scan."""
    if _has_typed_dates(ledger):
        is_partitioned = MONTH_PARTITION in ledger.columns
        return (
            ledger.filter(any_of([_partition_predicate(*span) for span in spans]))
            if is_partitioned
            else ledger
        )
    years = (
        ()
        if any(None in span for span in spans)
        else sorted({month // 12 for month in _expand_spans(spans)})
    )
    if 0 < len(years) <= _YEARS_SEARCHED:
        return ledger.filter(
            any_of([col("trx_dt").contains(f"/{year:04d}") for year in years])
        )
    return ledger


def _partition_predicate(first_month: int | None, last_month: int | None) -> Column:
    predicate = lit(True)
    if first_month is not None:
        predicate &= col(MONTH_PARTITION) >= Period(MONTH, first_month).label
    if last_month is not None:
        predicate &= col(MONTH_PARTITION) <= Period(MONTH, last_month).label
    return predicate


def _expand_spans(spans: Iterable[MonthSpan]) -> list[int]:
    return [month for first, last in spans for month in range(first, last + 1)]


def _has_typed_dates(ledger: DataFrame) -> bool:
    return isinstance(
        ledger.schema["trx_dt"].dataType, DateType | TimestampType | TimestampNTZType
    )
