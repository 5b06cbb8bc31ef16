"""Validate the completeness of delivered files against the row counts in their trailer records.

A *trailer* is a line like ``42 rows exported``. It ends an *export*: the postings since the previous trailer or the
start of the file. A *posting* is any other line that is neither blank nor an exact copy of the header. An export is
complete if its posting count matches its trailer. Postings after a file's last trailer cannot be verified.

Files are read in blocks, and an export may span any number of them. Only counts are exchanged between blocks, so
lines are never sorted or grouped, regardless of file size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    arrays_zip,
    asc,
    btrim,
    col,
    desc,
    element_at,
    flatten,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tallybook.frames import optimizer_barrier
from tallybook.functions.csv_fields import without_return
from tallybook.functions.money import coalesce_zero
from tallybook.storage.scratch import materialize

COMPLETE = "whole"
NO_TRAILER = "no_trailer"
LINES_MISSING = "lines_missing"
LINES_SURPLUS = "lines_surplus"

_TRAILER_PATTERN = r"(?dm)^(\d{1,12}) rows exported\r?(?:\n|\z)"

_BLOCK_KEYS = ["file_path", "body_start"]


def split_at_trailers(blocks: DataFrame) -> DataFrame:
    """Replace each block's ``body`` with ``stretches``, the n + 1 segments delimited by its n trailers.

    ``blocks`` must already have their header layout columns. Each segment is an array of lines, with null for
    non-posting lines; its trailer takes the last position. ``counts`` holds the number of postings per segment,
    ``posting_count`` their sum, and ``declared`` the row count from each trailer.
    """

    def posting_or_null(line: Column) -> Column:
        return when(
            (btrim(line, lit(" \t")) != "") & (md5(line) != col("header_digest")), line
        )

    def split_postings(text: Column) -> Column:
        return transform(transform(split(text, "\n"), without_return), posting_or_null)

    return (
        blocks.withColumn(
            "stretches",
            optimizer_barrier(
                transform(split("body", _TRAILER_PATTERN), split_postings)
            ),
        )
        .withColumns(
            {
                "declared": regexp_extract_all("body", lit(_TRAILER_PATTERN), 1).cast(
                    "array<bigint>"
                ),
                "counts": transform(
                    "stretches", lambda lines: size(array_compact(lines))
                ),
                "line_feeds": _array_sum(transform("stretches", size)) - 1,
            }
        )
        .withColumn("posting_count", _array_sum("counts"))
        .drop("body")
    )


def judged_postings(cut: DataFrame) -> DataFrame:
    """Return one row per posting, with its raw ``line``, 1-based ``line_no`` and validation result.

    ``cut`` is the materialized output of ``split_at_trailers``. ``verdict`` compares the export's actual posting count
    (``found``) with its trailer's count (``declared``). ``file_path`` and ``positions`` are passed through.
    """

    def with_export_counts(lines: Column, index: Column) -> Column:
        is_first = index == 0
        is_last = index == size("declared")
        cross_block_count = when(is_first, coalesce_zero("earlier")).otherwise(
            0
        ) + when(is_last, coalesce_zero("later")).otherwise(0)
        declared = when(is_last, col("declared_later")).otherwise(
            get("declared", index)
        )
        export = struct(
            declared.alias("declared"),
            (get("counts", index) + cross_block_count).alias("found"),
        )
        return arrays_zip(
            lines.alias("line"), array_repeat(export, size(lines)).alias("export")
        )

    postings = (
        cut.join(materialize(_cross_block_context(cut)), _BLOCK_KEYS, "left")
        .select(
            "file_path",
            "positions",
            (col("lines_before") + coalesce_zero("earlier_lines") + 1).alias(
                "first_line"
            ),
            posexplode(flatten(transform("stretches", with_export_counts))).alias(
                "place", "posting"
            ),
        )
        .filter(isnotnull("posting.line"))
    )
    line_no = (col("first_line") + col("place")).alias("line_no")
    verdict = (
        when(isnull("declared"), NO_TRAILER)
        .when(col("found") < col("declared"), LINES_MISSING)
        .when(col("found") > col("declared"), LINES_SURPLUS)
        .otherwise(COMPLETE)
    )
    numbered = postings.select(
        "file_path", "positions", line_no, "posting.line", "posting.export.*"
    )
    return numbered.withColumn("verdict", verdict)


def _cross_block_context(cut: DataFrame) -> DataFrame:
    """Compute cross-block counts for each block of a multi-block file. The windows process only a few counts per block.

    ``earlier`` counts the postings of the block's first export that are in preceding blocks. ``later`` counts those of
    its last export in following blocks, and ``declared_later`` is that export's trailer count, if any.
    ``earlier_lines`` is the number of lines before the block in the file's body.
    """
    preceding_window, following_window = (
        Window.partitionBy("file_path")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("body_start"), desc("body_start"))
    )
    blocks = cut.select(
        *_BLOCK_KEYS,
        "line_feeds",
        "posting_count",
        get("declared", 0).alias("first_declared"),
        get("counts", 0).alias("head"),
        element_at("counts", -1).alias("tail"),
    ).withColumns(
        {
            "earlier_lines": F.sum("line_feeds").over(preceding_window),
            "all_earlier": F.sum("posting_count").over(preceding_window),
            "all_later": F.sum("posting_count").over(following_window),
        }
    )

    def count_to_nearest_trailer(
        total_col: str, edge_count_col: str, window: WindowSpec
    ) -> Column:
        """Count the postings between this block and the nearest trailer or file boundary in the ``window`` direction."""
        beyond_trailer = when(
            isnotnull("first_declared"),
            coalesce_zero(total_col) + col("posting_count") - col(edge_count_col),
        )
        return col(total_col) - coalesce_zero(
            last(beyond_trailer, ignorenulls=True).over(window)
        )

    return blocks.filter(isnotnull("all_earlier") | isnotnull("all_later")).select(
        *_BLOCK_KEYS,
        "earlier_lines",
        count_to_nearest_trailer("all_earlier", "tail", preceding_window).alias(
            "earlier"
        ),
        count_to_nearest_trailer("all_later", "head", following_window).alias("later"),
        last("first_declared", ignorenulls=True)
        .over(following_window)
        .alias("declared_later"),
    )


def _array_sum(counts: Column | str) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
