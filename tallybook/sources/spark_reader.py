"""Read CSV files through Spark's text source, for compressed files and storage that only Spark can access.

The text source cannot read just a header, so each file is read once, in full, into a scratch table of line blocks.
Both headers and bodies are then extracted from that table. Large files are split across tasks unless their
compression codec is not splittable, and no lines are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

from tallybook.operators.deliveries import with_layout
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.files import HadoopStorage
from tallybook.storage.paths import Address, decode_url_path, escape_glob, safe_join
from tallybook.storage.scratch import materialize_result, new_scratch_path

# Maximum number of paths passed to a single scan.
_FILES_PER_SCAN = 100_000

_BLOCK_SCHEMA = "file_path string, body_start bigint, body string"

# Spark's readers skip hidden files, so each is copied into a directory named after it, with this file name prefix.
_VISIBLE = "copy"

# Captures a block's leading blank lines and its first non-blank line.
_FIRST_LINE_PATTERN = r"\A((?:\s*\n)?+)([^\n]*?)\r?\n"


def read_blocks(files: DataFrame, root: str) -> DataFrame:
    """Materialize the text of the ``ready`` files as blocks of complete lines, with ``body_start`` as the sort key."""
    spark = files.sparkSession
    storage = HadoopStorage(files.sparkSession, root)

    def iter_scans() -> Iterator[DataFrame]:
        copy_dir = new_scratch_path(spark)
        copied_paths = []
        for rows in batched(
            files.filter("ready").select("file_path").toLocalIterator(True),
            _FILES_PER_SCAN,
        ):
            visible_paths = []
            for (file_path,) in rows:
                if (file_name := file_path.rpartition("/")[2]).startswith(("_", ".")):
                    copied_paths.append(
                        safe_join(copy_dir, f"{file_path}/{_VISIBLE}{file_name}")
                    )
                    storage.copy(safe_join(root, file_path), copied_paths[-1])
                else:
                    visible_paths.append(safe_join(root, file_path))
            yield _scan(spark, visible_paths, root)
        yield _scan(spark, copied_paths, copy_dir).withColumn(
            "file_path", regexp_replace("file_path", r"/[^/]*\z", "")
        )

    return materialize_result(lambda: reduce(DataFrame.union, iter_scans()))


def parse_layouts(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the :func:`~tallybook.sources.task_reader.read_layouts` columns to ``files``, parsed from ``blocks``."""
    header = nullif(regexp_extract("body", _FIRST_LINE_PATTERN, 2), lit(""))
    first_header = F.min(
        when(header.isNotNull(), struct("body_start", header.alias("header")))
    )
    stats_df = blocks.groupBy("file_path").agg(
        first_header.alias("first"), F.sum(octet_length("body")).alias("size")
    )
    lines_before = lit(0).cast("long").alias("lines_before")
    headers_df = files.join(stats_df, "file_path", "left").select(
        "file_path", "ready", "first.body_start", "size", lines_before, "first.header"
    )
    is_header_only = col("size") <= octet_length("header") + len("\r\n")
    return with_layout(
        headers_df.withColumn(
            "only_returns", col("header").contains("\r") & is_header_only
        )
    )


def with_body(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join the layouts in ``files`` to their ``blocks``, adding ``body`` with the header replaced by a blank line."""
    is_large_file = is_hot_key(files, ["file_path"], weight="size")
    joined_df = look_up(
        blocks,
        files.withColumnRenamed("body_start", "header_block"),
        ["file_path"],
        busy=is_large_file,
    )
    has_header = col("body_start") == col("header_block")
    body = when(
        has_header, regexp_replace("body", _FIRST_LINE_PATTERN, "$1\n")
    ).otherwise(col("body"))
    return joined_df.select(*files.columns, body.alias("body"))


def _scan(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """Read the files at ``paths`` into blocks, with ``file_path`` relative to ``root``."""
    lines_df = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        make_valid_utf8("value").alias("line"),
    )
    prefix_length = len(Address.of(root).path) + 1
    file_path = substr(decode_url_path("file_path"), lit(prefix_length + 1))
    return lines_df.mapInArrow(_group_lines_into_blocks, _BLOCK_SCHEMA).withColumn(
        "file_path", file_path
    )


def _group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines from the same file and input split into blocks.

    A split contains the lines that start after its first byte and no later than the next split's first byte. Every
    line is at least one byte long, so the split offset plus the line number increases monotonically across the file.
    """
    current_split, next_line = None, 0
    for batch in batches:
        file_ids = pc.dictionary_encode(batch["file_path"]).indices.to_numpy()
        splits = batch["split"].to_numpy()
        bounds = [
            0,
            *(np.flatnonzero(np.diff(file_ids) | np.diff(splits)) + 1).tolist(),
            batch.num_rows,
        ]
        offsets = []
        for start, end in pairwise(bounds):
            if current_split != (
                split := (batch["file_path"][start].as_py(), int(splits[start]))
            ):
                current_split = split
                next_line = split[1] + (split[1] > 0)
            offsets.append(next_line)
            next_line += end - start
        terminated_lines = pc.binary_join_element_wise(
            batch["line"].cast(pa.string()), "", "\n"
        )
        bodies = pc.binary_join(pa.ListArray.from_arrays(bounds, terminated_lines), "")
        yield pa.record_batch(
            {
                "file_path": batch["file_path"].take(bounds[:-1]),
                "body_start": offsets,
                "body": bodies,
            }
        )
