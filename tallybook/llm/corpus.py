"""Shared helpers for operators on a document table, which has at least ``doc_id`` and ``text`` columns.

Operators work on narrow projections and join their results back to the documents at the end. Until then, a document's
columns are nested in one struct to avoid name collisions. Every operator returns empty output for empty input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

WHITESPACE = " \t\n\x0b\x0c\r"

# Composite key that distinguishes rows even when an ID is null or shared by different texts.
ROW_KEYS = ("doc_id", "row_hash")


def row_key_columns(*extra_cols: Column | str) -> list[Column]:
    """Build the ``ROW_KEYS`` columns for an operator whose results depend on the text and ``extra_cols``."""
    return [col("doc_id"), xxhash64("doc_id", "text", *extra_cols).alias("row_hash")]


def join_row_results(
    docs: DataFrame, results: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Left-join ``docs``, nested in a ``doc`` struct, to ``results``, which has at most one row per row key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the documents.
    """
    nested_docs = docs.select(*row_key_columns(*extra_cols), struct("*").alias("doc"))
    renamed_results = results.withColumnsRenamed(
        {"doc_id": "found_id", "row_hash": "found_hash"}
    ).hint("shuffle_hash")
    # The join is partitioned by the hash alone, so a later step keyed on ``ROW_KEYS`` needs no extra shuffle.
    same_id = coalesce(
        col("doc_id") == col("found_id"), isnull("doc_id") & isnull("found_id")
    )
    return nested_docs.join(
        renamed_results, (col("row_hash") == col("found_hash")) & same_id, "left"
    ).drop("found_id", "found_hash")


def flatten_doc(
    df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``doc`` struct into columns. Each override replaces the column of the same name, or is appended."""
    new_columns = dict(overrides or {})
    doc_columns = [
        new_columns.pop(name.lower(), col("doc")[name]).alias(name)
        for name in df.schema["doc"].dataType.names
    ]
    return df.select(
        *doc_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))
