"""Range expressions such as ``2017Q1, 2017M01-2018M03, 2018M04..2018M06``, for a whole table of requests at once.

An expression is a comma-separated list of *items*. An item is one period (form ``single``), ``A-B`` for each
period from A to B separately (``each``), or ``A..B`` for those periods combined (``span``). A *window* is what one
report covers: the months from ``lo_month`` to ``hi_month``, both included.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallybook.frames import optimizer_barrier
from tallybook.functions.periods import (
    MONTH,
    MONTHS_PER_PERIOD,
    QUARTER,
    Period,
    months_per_period,
    period_label,
    period_start,
    window_label,
)
from tallybook.functions.text import strip

SINGLE = "single"
EACH = "each"
SPAN = "span"
FORMS = (SINGLE, EACH, SPAN)
OK = "ok"

# A period is a year, a unit (M or Q) and a number. The optional end period must use the same unit.
_ITEM_PATTERN = r"(\d{4})([MQ])(\d\d?)(?:(-|\.\.)(\d{4})\2(\d\d?))?"
_ITEM_GROUPS = ("year", "unit", "number", "separator", "end_year", "end_number")


class RangeItem(NamedTuple):
    """A valid, parsed range item, used as a job parameter."""

    form: str
    freq: str
    lo_month: int
    hi_month: int

    @property
    def label(self) -> str:
        """The label for the item's full range."""
        first = Period(self.freq, self.lo_month)
        last = Period(self.freq, self.hi_month + 1).shifted(-1)
        return first.label if first == last else f"{first.label}..{last.label}"

    def window_labels(self) -> list[str]:
        if self.form != EACH:
            return [self.label]
        starts = range(self.lo_month, self.hi_month + 1, MONTHS_PER_PERIOD[self.freq])
        return [Period(self.freq, start).label for start in starts]


def parse_request_items(requests: DataFrame) -> DataFrame:
    """Explode ``range_expr`` into one row per item, including empty and duplicate items, and parse them.

    Adds ``pos`` (1-based), ``item`` and ``status``: ``malformed``, ``out_of_range``, ``reversed`` or ``ok``.
    ``form``, ``freq``, ``lo_month`` and ``hi_month`` are null unless the status is ``ok``.
    """
    passthrough_cols = _other_columns(requests)
    parts = col("_parts")
    exploded = (
        requests.select(
            *passthrough_cols, posexplode(split("range_expr", ",")).alias("pos", "item")
        )
        .withColumns({"pos": col("pos") + 1, "item": strip(col("item"))})
        .withColumn("_parts", optimizer_barrier(_parts(col("item"))))
        .withColumn("status", _item_status(parts))
    )
    item = when(col("status") == OK, _build_item(parts))
    return exploded.select(
        *passthrough_cols,
        "pos",
        "item",
        "status",
        *(item[name].alias(name) for name in RangeItem._fields),
    )


def parse_valid_items(requests: DataFrame) -> DataFrame:
    """Return only the valid items. Invalid items are dropped without affecting the rest of their request."""
    return parse_request_items(requests).filter(col("status") == OK).drop("status")


def with_boundary_labels(items: DataFrame) -> DataFrame:
    """Add ``first_period`` and ``last_period``, the normalized labels of each item's bounds."""
    freq = col("freq")
    return items.withColumns(
        {
            "first_period": period_label(col("lo_month"), freq),
            "last_period": period_label(col("hi_month"), freq),
        }
    )


def expand_to_windows(items: DataFrame) -> DataFrame:
    """Expand valid items: an ``each`` item becomes one row per period, any other item stays one window."""
    lo_month = col("lo_month")
    starts = when(
        col("form") == EACH,
        sequence(lo_month, "hi_month", months_per_period(col("freq"))),
    )
    exploded = items.withColumn(
        "month_index", explode(coalesce(starts, array(lo_month)))
    )
    return narrow_to_window(exploded).drop("month_index")


def narrow_to_window(items: DataFrame) -> DataFrame:
    """Narrow each valid item's ``lo_month`` and ``hi_month`` to the window that contains ``month_index``."""
    is_each = col("form") == EACH
    freq = col("freq")
    start = period_start(col("month_index"), freq)
    return items.withColumns(
        {
            "lo_month": when(is_each, start).otherwise(col("lo_month")),
            "hi_month": when(is_each, start + months_per_period(freq) - 1).otherwise(
                col("hi_month")
            ),
        }
    )


def label_of_window() -> Column:
    """Build the ``period`` label from the ``freq``, ``lo_month`` and ``hi_month`` columns."""
    return window_label(col("lo_month"), col("hi_month"), col("freq")).alias("period")


def merge_overlapping_items(
    requests: DataFrame, forms: Sequence[str] = FORMS
) -> DataFrame:
    """Rewrite each request's valid items of the given ``forms`` so that they produce each window exactly once.

    Uses array functions within each request row. Multi-period spans are deduplicated. All other items are intervals
    of single-period windows, whose union depends only on their start and end points. Starts and ends are therefore
    sorted independently and paired by index, and each interval is trimmed to begin after the previous one ends.
    """

    def is_interval(item: Column) -> Column:
        return (item["form"] == EACH) | (
            item["hi_month"] - item["lo_month"] < months_per_period(item["freq"])
        )

    def sorted_bounds(field: str) -> Column:
        intervals = F.filter("_items", is_interval)
        return sort_array(
            transform(
                intervals,
                lambda x: struct(x["freq"].alias("freq"), x[field].alias("month")),
            )
        )

    def trim_overlap(start: Column, index: Column) -> Column:
        end = get("_ends", index)
        prev_end = get("_ends", index - 1)
        lo_month = greatest(
            start["month"],
            when(prev_end["freq"] == start["freq"], prev_end["month"] + 1),
        )
        return _to_item_struct(lit(EACH), start["freq"], lo_month, end["month"])

    parts = transform(split("range_expr", ","), lambda text: _parts(strip(text)))
    items = transform(
        F.filter(parts, lambda item_parts: _item_status(item_parts) == OK), _build_item
    )
    bounds = struct(
        sorted_bounds("lo_month").alias("_starts"),
        sorted_bounds("hi_month").alias("_ends"),
    )
    intervals = F.filter(
        transform("_starts", trim_overlap), lambda x: x["lo_month"] <= x["hi_month"]
    )
    spans = array_distinct(F.filter("_items", lambda item: ~is_interval(item)))
    return (
        requests.withColumn(
            "_items",
            optimizer_barrier(F.filter(items, lambda item: item["form"].isin(*forms))),
        )
        .select("*", inline(array(bounds)))
        .select(*_other_columns(requests), inline(concat(intervals, spans)))
    )


def distinct_windows(requests: DataFrame, forms: Sequence[str] = FORMS) -> DataFrame:
    """Return the distinct labelled windows of each request, without a shuffle."""
    windows = expand_to_windows(merge_overlapping_items(requests, forms))
    return windows.select(
        *_other_columns(requests), label_of_window(), "freq", "lo_month", "hi_month"
    )


def _other_columns(requests: DataFrame) -> list[str]:
    return [name for name in requests.columns if name != "range_expr"]


def _parts(text: Column) -> Column:
    """Extract all ``_ITEM_GROUPS`` into an array with one regex match. Elements are empty if the item is malformed."""
    replacement = ",".join(f"${number}" for number, _ in enumerate(_ITEM_GROUPS, 1))
    return split(
        regexp_replace(text, rf"(?s)\A(?:{_ITEM_PATTERN}|.*)\z", replacement), ","
    )


def _part(parts: Column, name: str) -> Column:
    """Return one of the ``_ITEM_GROUPS`` as a string, or null if that capture group did not match."""
    text = parts[_ITEM_GROUPS.index(name)]
    return when(text != "", text)


def _build_item(parts: Column) -> Column:
    """Build a struct with the fields of :class:`RangeItem`. It is only meaningful if the status is ``ok``."""
    separator = _part(parts, "separator")
    freq = when(_part(parts, "unit") == "M", MONTH).otherwise(QUARTER)
    form = when(separator.isNull(), SINGLE).when(separator == "-", EACH).otherwise(SPAN)
    (year, end_year), (number, end_number) = _parse_bounds(
        parts, "year"
    ), _parse_bounds(parts, "number")
    length = months_per_period(freq)
    return _to_item_struct(
        form,
        freq,
        year * 12 + (number - 1) * length,
        end_year * 12 + end_number * length - 1,
    )


def _item_status(parts: Column) -> Column:
    item = _build_item(parts)
    numbers = _parse_bounds(parts, "number")
    return (
        when(_part(parts, "unit").isNull(), "malformed")
        .when(
            (least(*numbers) < 1)
            | (greatest(*numbers) * months_per_period(item["freq"]) > 12),
            "out_of_range",
        )
        .when(item["hi_month"] < item["lo_month"], "reversed")
        .otherwise(OK)
    )


def _parse_bounds(parts: Column, name: str) -> tuple[Column, Column]:
    first = _part(parts, name)
    last = _part(parts, f"end_{name}")
    return first.cast("int"), coalesce(last, first).cast("int")


def _to_item_struct(*values: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for value, name in zip(values, RangeItem._fields, strict=True)
        )
    )
