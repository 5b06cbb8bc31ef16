"""Readers for ledgers delivered as CSV files, each with its own header."""

import logging
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tallybook.columns import LEDGER_COLUMNS
from tallybook.functions.csv_fields import CSV_OPTIONS
from tallybook.operators.deliveries import (
    DELIVERY_SUFFIX,
    STATUS_OK,
    parse_ledger_lines,
    build_manifest,
)
from tallybook.sources import spark_reader, task_reader
from tallybook.sources.file_tree import is_glob, list_files, split_glob
from tallybook.sources.task_reader import BLOCK_BYTES
from tallybook.storage.files import ArrowStorage, get_storage
from tallybook.storage.paths import qualify_path
from tallybook.storage.scratch import materialize, new_temp_path

log = logging.getLogger(__name__)

NOT_READY = "no_marker"
NO_LINE_FEEDS = "no_line_feeds"

# File extensions that Spark decompresses automatically.
COMPRESSED_SUFFIXES = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")
_COMPRESSED_PATTERN = rf"\.(?:{'|'.join(COMPRESSED_SUFFIXES)})"

# Approximate maximum input size per task, to limit recomputation when an executor is lost.
_BYTES_PER_TASK = 256 * 1024 * 1024


@dataclass(frozen=True)
class Deliveries:
    """A snapshot of the input files for one run. Files that arrive after the run starts have no effect on it.

    Compressed files, and files that tasks cannot open directly, go through Spark's built-in reader. Their content is
    read along with their headers and materialized in ``stored_blocks``.
    """

    root: str
    files: DataFrame
    stored_blocks: DataFrame | None = None

    @classmethod
    def inspect(
        cls, files: DataFrame, root: str, any_compressed: bool = False
    ) -> "Deliveries":
        """Read the headers of ``files``, a DataFrame of ``file_path`` and ``ready``. Only ready files are opened."""
        root = qualify_path(files.sparkSession, root)
        if not _tasks_can_open(files.sparkSession, root):
            layouts, blocks = _read_with_spark(files, root)
        elif any_compressed:
            layouts, blocks = _read_with_spark(files.filter(_is_compressed()), root)
            layouts = layouts.unionByName(
                task_reader.read_layouts(files.filter(~_is_compressed()), root)
            )
        else:
            layouts = task_reader.read_layouts(files, root)
            blocks = None
        status = when(col("ready"), col("status")).otherwise(NOT_READY)
        ignore_reason = when(col("only_returns"), NO_LINE_FEEDS).when(
            status != STATUS_OK, status
        )
        classified_files = layouts.withColumns(
            {"status": status, "left_out_for": ignore_reason}
        ).drop("only_returns")
        return cls(root, materialize(classified_files), blocks)

    @property
    def usable(self) -> DataFrame:
        return self.files.filter(isnull("left_out_for")).drop("left_out_for")

    @property
    def usable_bytes(self) -> int:
        """Total size of the usable files; zero only if there are none."""
        return sum(stats.size for stats in self._by_reason if not stats.left_out_for)

    @property
    def ignored(self) -> DataFrame:
        """The ``file_path`` and ``reason`` of each ignored file.

        The reason is ``no_marker``, ``missing_column``, ``empty``, or ``no_line_feeds`` for CR-only line endings.
        """
        return self.files.select(
            "file_path", col("left_out_for").alias("reason")
        ).dropna()

    @property
    def ignored_counts(self) -> dict[str, int]:
        """Number of ignored files by reason, omitting reasons with no files."""
        return dict(
            sorted(
                (stats.left_out_for, stats.files)
                for stats in self._by_reason
                if stats.left_out_for
            )
        )

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return the usable files with the text after the header as ``body`` blocks, whose order is given by ``body_start``."""
        files = self.usable.drop("ready", "status")
        block_dfs = []
        if self.stored_blocks is not None:
            block_dfs.append(spark_reader.with_body(files, self.stored_blocks))
        if _tasks_can_open(files.sparkSession, self.root):
            num_tasks = self.usable_bytes // _BYTES_PER_TASK + 1
            block_dfs.append(
                task_reader.with_body(
                    files.filter(~_is_compressed()), self.root, block_bytes, num_tasks
                )
            )
        return reduce(DataFrame.unionByName, block_dfs)

    def ledger(self, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Parse the usable files into ledger rows with their ``file_path``. All values are strings, so 007 stays 007."""
        return parse_ledger_lines(self.blocks(block_bytes))

    def name_ignored(self, output_dir: str | None = None) -> str | None:
        """Write the list of ignored files as CSV from the executors and return its folder, or None if there are none.

        The folder is created under ``output_dir``, or on shared storage by default. Only its path and counts are logged.
        """
        if not self.ignored_counts:
            return None
        if output_dir:
            folder = f"{output_dir}/{datetime.now():%Y%m%d-%H%M%S.%f}"
        else:
            folder = new_temp_path(self.files.sparkSession, "ignored-files")
        self.ignored.hint("rebalance").write.options(**CSV_OPTIONS).csv(
            folder, header=True
        )
        counts = ", ".join(
            f"{count} {reason}" for reason, count in self.ignored_counts.items()
        )
        log.warning(
            "files ignored under %s: %s; they are listed in %s",
            self.root,
            counts,
            folder,
        )
        return folder

    @cached_property
    def _by_reason(self) -> list[Row]:
        stats = self.files.groupBy("left_out_for").agg(
            F.count("*").alias("files"), F.sum("size").alias("size")
        )
        return stats.collect()


def build_file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``file_path`` and ``ready`` flag of every delivery at any depth under ``landing_dir``."""
    return build_manifest(list_files(spark, landing_dir))


def read_ready_deliveries(spark: SparkSession, landing_dir: str) -> Deliveries:
    """Return the deliveries under ``landing_dir``, reading only those with a marker file."""
    return Deliveries.inspect(build_file_manifest(spark, landing_dir), landing_dir)


def read_csv_deliveries(
    spark: SparkSession, path: str, with_compressed: bool = False
) -> Deliveries:
    """Read deliveries from a file, a folder tree, or a glob of files and folders, without requiring marker files.

    A file that is named or matched directly may be compressed. Within folders, files like ``a.csv.gz`` are included
    only if ``with_compressed`` is set.
    """
    suffix_regex = re.escape(DELIVERY_SUFFIX) + (
        f"(?:{_COMPRESSED_PATTERN})?" if with_compressed else ""
    )
    path = qualify_path(spark, path)
    storage = get_storage(spark, path)
    is_file = storage.is_file(path)
    is_folder = storage.is_folder(path)
    if is_file:
        root, _, name = path.rpartition("/")
        files = spark.range(1, numPartitions=1).select(lit(name).alias("file_path"))
    elif is_folder:
        root = path
        files = list_files(spark, path).filter(
            col("file_path").rlike(rf"{suffix_regex}\z")
        )
    elif is_glob(path):
        root, glob_regex = split_glob(path)
        matches_glob = col("file_path").rlike(
            rf"(?s)^{glob_regex}(?:/.*{suffix_regex})?\z"
        )
        files = list_files(spark, root, follow_links=True).filter(matches_glob)
    else:
        raise FileNotFoundError(f"no input {path}")

    any_compressed = (with_compressed or not is_folder) and not files.filter(
        _is_compressed()
    ).isEmpty()
    deliveries = Deliveries.inspect(
        files.withColumn("ready", lit(True)), root, any_compressed
    )
    if not deliveries.usable_bytes:
        if is_file and NO_LINE_FEEDS in deliveries.ignored_counts:
            raise ValueError(
                f"the lines of {path} end in carriage returns alone; read it as uniform-csv"
            )
        if is_file:
            raise ValueError(
                f"{path} lacks one of the columns {', '.join(LEDGER_COLUMNS)}"
            )
        if not is_folder and deliveries.files.isEmpty():
            raise FileNotFoundError(f"no input matches {path}")
        log.warning("%s has no CSV file with all ledger columns", path)
    return deliveries


def _is_compressed() -> Column:
    return col("file_path").rlike(rf"{_COMPRESSED_PATTERN}\z")


def _tasks_can_open(spark: SparkSession, root: str) -> bool:
    return isinstance(get_storage(spark, root), ArrowStorage)


def _read_with_spark(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Read ``files`` with Spark's built-in reader, and return their layouts and materialized blocks."""
    files = materialize(files.select("file_path", "ready"))
    blocks = spark_reader.read_blocks(files, root)
    return spark_reader.parse_layouts(files, blocks), blocks
