"""Remove boilerplate lines shared by many documents, such as menus and licence notices, using DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tallybook.llm.corpus import (
    ROW_KEYS,
    WHITESPACE,
    join_row_results,
    row_key_columns,
    text_or_empty,
    flatten_doc,
)
from tallybook.skew import BUSY_ROWS, is_hot_key, look_up
from tallybook.storage.scratch import materialize, materialize_result

# Use two hashes, because a single 64-bit hash would collide across a trillion lines.
_LINE_HASH_COLUMNS = ("high", "low")


def drop_frequent_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove frequent lines from ``docs``, adding ``n_lines`` (the count before removal) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of
    at least ``min_length`` code points that appears in at least ``min_documents`` distinct ids is kept only in the
    document with the largest id, which retains every occurrence. Remaining lines keep their order and original text.

    Every row is returned, regardless of length. A null or empty text counts as one empty line and is left unchanged.
    Rows with the same id count as one document; rows with a null id are not counted, but still have frequent lines
    removed. Other columns are passed through, and existing ``n_lines`` and ``n_dropped`` columns are overwritten. Empty
    input gives empty output.
    """
    counts = {
        "n_lines": size("lines"),
        "n_dropped": coalesce(array_size("positions"), lit(0)),
    }
    column_updates = {
        "text": _filtered_text(),
        **{name: count.cast("long") for name, count in counts.items()},
    }
    return flatten_doc(
        _with_dropped_positions(docs, min_length, min_documents), column_updates
    )


def without_frequent_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove frequent lines like ``drop_frequent_lines``, but update only ``text`` and add no columns."""
    return flatten_doc(
        _with_dropped_positions(docs, min_length, min_documents),
        {"text": _filtered_text()},
    )


def _with_dropped_positions(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    dropped_positions = materialize_result(
        lambda: _find_dropped_positions(docs, min_length, min_documents)
    )
    return join_row_results(docs, dropped_positions).withColumn(
        "lines", _split_lines(col("doc.text"))
    )


def _filtered_text() -> Column:
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    reassembled = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    return when(col("positions").isNull(), col("doc.text")).otherwise(reassembled)


def _split_lines(text: Column) -> Column:
    return split(text_or_empty(text), "\n")


def _find_dropped_positions(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop for each affected row. Only hashes are shuffled, never line text."""
    line = col("line")
    # For pure ASCII lines, lower() is equivalent to translate() and much faster.
    lowercased_line = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    line_hashes = materialize(
        docs.select(*row_key_columns(), "text")
        .select(
            *ROW_KEYS, posexplode(_split_lines(col("text"))).alias("position", "line")
        )
        .withColumn("line", btrim(line, lit(WHITESPACE)))
        .filter(length(line) >= min_length)
        .withColumn("line", lowercased_line)
        .select(
            *ROW_KEYS,
            "position",
            *(xxhash64(lit(name), line).alias(name) for name in _LINE_HASH_COLUMNS)
        )
    )
    is_frequent = col("holders") >= min_documents
    # count_distinct groups by line and id first, so a line present in every document is spread across all tasks.
    line_stats = materialize(
        line_hashes.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct("doc_id").alias("holders"),
            F.max("doc_id").alias("keeper"),
            F.count("*").alias("uses"),
        )
        .filter(is_frequent | (col("uses") >= BUSY_ROWS))
    )
    return (
        look_up(
            line_hashes,
            line_stats.filter(is_frequent),
            _LINE_HASH_COLUMNS,
            busy=is_hot_key(line_stats, _LINE_HASH_COLUMNS, weight="uses"),
        )
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*ROW_KEYS)
        .agg(collect_set("position").alias("positions"))
    )
