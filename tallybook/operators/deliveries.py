"""Parsing of CSV deliveries and their marker files.

A *delivery* is a file whose name ends in ``.csv``. It is *ready* once a marker file with the same name plus ``.done``
exists, regardless of the marker's content. Each delivery starts with a header naming its columns in any order or case.

These operators take DataFrames of files, loaded either from a directory tree or from a table that stores one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    col,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from tallybook.columns import LEDGER_COLUMNS
from tallybook.frames import spread
from tallybook.functions.csv_fields import field_text, parse_header, parse_line_fields

DELIVERY_SUFFIX = ".csv"
MARKER_SUFFIX = ".done"
STATUS_OK = "ok"

# The required ledger columns, plus optional columns that are kept when present.
DELIVERY_COLUMNS = ("trx_id", *LEDGER_COLUMNS, "memo")


def is_delivery() -> Column:
    return col("file_path").endswith(DELIVERY_SUFFIX)


def build_manifest(files: DataFrame) -> DataFrame:
    """Return the deliveries in ``files`` with a ``ready`` flag. Also supports streaming DataFrames.

    Other columns are preserved, and the marker's columns are prefixed with ``marker_``. A delivery and its marker
    share a grouping key, so the files are listed and shuffled only once.
    """
    path = col("file_path")
    is_marker = path.endswith(DELIVERY_SUFFIX + MARKER_SUFFIX)
    delivery_path = when(
        is_marker, left(path, length(path) - len(MARKER_SUFFIX))
    ).otherwise(path)
    metadata_cols = [
        F.max(when(condition, col(name))).alias(prefix + name)
        for prefix, condition in (("", ~is_marker), ("marker_", is_marker))
        for name in files.columns
        if name != "file_path"
    ]
    return (
        files.filter(is_delivery() | is_marker)
        .groupBy(delivery_path.alias("file_path"))
        .agg(
            bool_or(is_marker).alias("ready"),
            bool_or(~is_marker).alias("_delivered"),
            *metadata_cols,
        )
        .filter("_delivered")
        .drop("_delivered")
    )


def parse_stored_deliveries(
    files: DataFrame, block_length: int = 1_000_000
) -> DataFrame:
    """Parse deliveries from a table of ``file_path`` and ``file_text`` into ``file_path``, ``header`` and ``body``.

    The body of a large file is split at line boundaries into blocks, one per row, and repartitioned across tasks.
    Only large files are shuffled.
    """
    prefix_re = r"^\uFEFF?+(?:\s*\z|\s*\n)?+"
    header = nullif(
        regexp_extract("file_text", prefix_re + r"([^\n]*?)\r?(?:\n|\z)", 1), lit("")
    ).alias("header")
    body = regexp_replace("file_text", prefix_re + r"[^\n]*", "")
    deliveries = files.filter(is_delivery())
    is_large = octet_length("file_text") > block_length

    body_blocks = regexp_extract_all(
        body, lit(rf"(?s).{{0,{block_length}}}+[^\n]*+\n?"), 0
    )
    blocks = deliveries.filter(is_large).select(
        "file_path", header, posexplode(body_blocks).alias("block_no", "body")
    )
    small_files = deliveries.filter(~is_large).select(
        "file_path", header, body.alias("body")
    )
    return small_files.unionByName(
        spread(blocks, "file_path", "block_no").drop("block_no")
    )


def with_layout(deliveries: DataFrame) -> DataFrame:
    """Replace ``header`` with the layout metadata parsed from it.

    The ``positions`` struct holds the zero-based field index of each of ``DELIVERY_COLUMNS``, or -1 if it is
    missing; duplicate names resolve to the first occurrence. ``field_count`` is the number of header fields, and
    ``header_digest`` is the header's MD5. For ``status``, see :func:`layout_status`.
    """
    names = col("_names")
    positions = struct(
        *(
            (array_position(names, name).cast("int") - 1).alias(name)
            for name in DELIVERY_COLUMNS
        )
    )
    return (
        deliveries.withColumn("_names", parse_header(col("header")))
        .withColumns(
            {
                "positions": positions,
                "field_count": array_size(names),
                "header_digest": md5("header"),
            }
        )
        .withColumn("status", layout_status())
        .drop("header", "_names")
    )


def layout_status() -> Column:
    """Return ``empty`` if a file has no header, ``missing_column`` if it lacks a ledger column, otherwise ``ok``."""
    has_missing_column = least(*(f"positions.{name}" for name in LEDGER_COLUMNS)) < 0
    return (
        when(isnull("field_count"), "empty")
        .when(has_missing_column, "missing_column")
        .otherwise(STATUS_OK)
    )


def with_fields(deliveries: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line with its parsed ``fields``, which are null for blank lines.

    All non-blank lines are treated as data, even repeated headers and trailers. Those have no date, so reports
    exclude them.
    """
    lines = deliveries.withColumn("_line", explode(split("body", "\n")))
    return lines.withColumn("fields", parse_line_fields(col("_line"))).drop(
        "body", "_line"
    )


def parse_ledger_lines(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries with layout metadata into a ledger of string columns, with each line's ``file_path``."""
    return select_ledger_columns(
        with_fields(deliveries.select("file_path", "positions", "body"))
    )


def select_ledger_columns(lines: DataFrame) -> DataFrame:
    """Select ``file_path`` and the ``DELIVERY_COLUMNS``, indexed by ``positions``, from lines that have ``fields``."""
    fields = (
        get("fields", f"positions.{name}").alias(name) for name in DELIVERY_COLUMNS
    )
    # Passing the fields through a generator ensures each line is split only once, regardless of downstream filters.
    projected = lines.select(
        "file_path", inline(when(isnotnull("fields"), array(struct(*fields))))
    )
    return projected.select(
        "file_path", *(field_text(col(name)).alias(name) for name in DELIVERY_COLUMNS)
    )
