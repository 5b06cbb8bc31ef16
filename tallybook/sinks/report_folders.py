"""Report folder sink. Each folder holds one sorted CSV file and, once that is complete, a ``_SUCCESS`` marker.

A report can be far too large to sort in one task, so all reports are sorted together across the cluster and written as
ordered part files. If the file system supports concatenation, it merges each report's part files. Otherwise one task
per report copies them into a single file.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    isnotnull,
    left,
    length,
    lit,
    md5,
    regexp_extract,
    when,
)

from tallybook.columns import ACCOUNT_KEYS
from tallybook.frames import optimizer_barrier, spread
from tallybook.functions.csv_fields import CSV_OPTIONS
from tallybook.operators.ordering import with_sort_keys
from tallybook.session import task_count
from tallybook.storage.files import HadoopStorage, Storage, get_storage
from tallybook.storage.path_work import map_paths
from tallybook.storage.paths import escape_glob, safe_join, qualify_path
from tallybook.storage.scratch import materialize

REPORT_FILE = "part-00000.csv"
SUCCESS_MARKER = "_SUCCESS"
REPORT_HEADER = b"TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL\n"

# Maximum lines per part file, since Spark may have to read a whole part file as a single value.
_LINES_PER_PIECE = 1_000_000

# Spark names a part file by its range partition ID and its sequence number within that partition.
_PART_FILE_PATTERN = r"part-(\d+)-[^/]*\.c(\d+)\.\w+$"

# Sentinel directory inside the staging directory. It is removed before the part files are cleaned up.
_INTACT = "intact"

StopPredicate = Callable[[str], bool]


class WriteStopped(Exception):
    """Raised when a write is stopped before all reports are complete. Rerun with ``resume`` to write the rest."""


def write_reports(
    lines: DataFrame,
    folders: DataFrame,
    output_dir: str,
    key: str,
    resume: bool = False,
    stop: StopPredicate | None = None,
) -> None:
    """Write one report for each row of ``folders``, at its relative path ``folder`` under ``output_dir``.

    Each report contains the ``lines`` that match on the ``key`` column, or only the header if none match.
    Keys consist of letters, digits, dots and dashes. Folders may share a key, whose lines are then sorted only once.

    Existing report files are overwritten, and nothing else in ``output_dir`` is modified. With ``resume``, folders
    that are already complete are skipped.

    Each task calls ``stop`` with the folder just before writing its success marker, e.g. to enforce a deadline. If it
    returns true, the task skips that marker and its remaining folders, and :class:`WriteStopped` is raised.
    """
    output_dir = qualify_path(lines.sparkSession, output_dir)
    storage = get_storage(lines.sparkSession, output_dir)
    folders = spread(
        folders.select(col(key).alias("key"), "folder").distinct(), "folder"
    )
    # The optimizer would drop a constant key from the sort, and the writer might then re-sort by that key alone.
    lines = lines.select(
        optimizer_barrier(col(key)).alias("key"), *ACCOUNT_KEYS, "total"
    )
    if resume:
        filter_incomplete = partial(_unfinished, storage, output_dir)
        folders = materialize(
            map_paths(storage, folders, filter_incomplete, "key string, folder string")
        )
        lines = lines.join(folders, "key", "left_semi")
        folders = spread(folders, "folder")

    with storage.staging(output_dir) as staging:
        storage.make_folder(f"{staging}/{_INTACT}")
        try:
            _write_part_files(lines, staging)
            if isinstance(storage, HadoopStorage):
                folders = _merge_parts_with_spark(
                    folders, staging, storage.can_join(staging)
                )
            publish = partial(_publish, storage, output_dir, staging, stop)
            if map_paths(storage, folders, publish, "stopped_at string").collect():
                raise WriteStopped(f"some reports under {output_dir} are unfinished")
        finally:
            # Tasks of a failed job may still be running, and must not mistake deleted part files for an empty report.
            storage.remove(f"{staging}/{_INTACT}")


def write_report(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` as a single report in ``folder``, overwriting any existing report file."""
    constant_key = lit("report")
    folders = lines.sparkSession.range(1, numPartitions=1).select(
        constant_key.alias("key"), lit("").alias("folder")
    )
    write_reports(lines.withColumn("key", constant_key), folders, folder, "key")


def _write_part_files(lines: DataFrame, staging: str) -> None:
    keyed_lines, sort_keys = with_sort_keys(lines)
    sorted_lines = (
        keyed_lines.repartitionByRange("key", *sort_keys)
        .sortWithinPartitions("key", *sort_keys)
        .select(*lines.columns)
    )
    writer = sorted_lines.write.partitionBy("key").options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_LINES_PER_PIECE
    )
    writer.csv(f"{staging}/pieces")


def _merge_parts_with_spark(
    folders: DataFrame, staging: str, can_concat: bool
) -> DataFrame:
    """Merge the reports that the file system cannot concatenate, and return ``folders`` with a ``copy`` ID for each.

    Concatenation consumes its source files, so reports that share part files are always merged by Spark. Each part
    file is read as a single value, so its lines are not parsed or sorted again.
    """
    spark = folders.sparkSession
    use_concat = (
        count("*").over(Window.partitionBy("key")) == 1 if can_concat else lit(False)
    )
    folders = materialize(
        folders.withColumn(
            "copy", when(~use_concat, md5(concat_ws("/", "key", "folder")))
        )
    )
    to_merge = folders.filter(isnotnull("copy"))

    key, partition_id, file_index = (
        regexp_extract("_metadata.file_path", f"/key=([^/]*)/{_PART_FILE_PATTERN}", n)
        for n in (1, 2, 3)
    )
    part_files = spark.read.text(
        escape_glob(f"{staging}/pieces"), wholetext=True, recursiveFileLookup=True
    ).select(
        key.alias("key"),
        array(partition_id, file_index).cast("array<int>").alias("place"),
        "value",
    )
    headers = to_merge.select(
        "copy", lit([-1]).alias("place"), lit(REPORT_HEADER.decode()).alias("value")
    )
    sorted_parts = (
        headers.unionByName(part_files.join(to_merge, "key").select(*headers.columns))
        .repartition(task_count(spark), "copy")
        .sortWithinPartitions("copy", "place")
    )
    # Strip the trailing line feed from each value, since the writer appends one.
    trimmed_parts = sorted_parts.select("copy", left("value", length("value") - 1))
    trimmed_parts.write.partitionBy("copy").option("maxRecordsPerFile", 0).text(
        f"{staging}/copies", lineSep="\n"
    )
    return folders


def _unfinished(
    storage: Storage, output_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        markers = [
            f"{safe_join(output_dir, folder)}/{SUCCESS_MARKER}"
            for folder in batch["folder"].to_pylist()
        ]
        yield batch.filter(
            pa.array([not storage.is_file(marker) for marker in markers], pa.bool_())
        )


def _publish(
    storage: Storage,
    output_dir: str,
    staging: str,
    stop: StopPredicate | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble each report at a temporary path and move it into place, so that task retries are safe.

    Yields a row only if ``stop`` interrupts the task.
    """
    for batch in batches:
        for report in batch.to_pylist():
            merged_path = _assemble_report(
                storage, staging, report["key"], report.get("copy")
            )
            if not storage.is_folder(f"{staging}/{_INTACT}"):
                raise FileNotFoundError(
                    f"the pieces of {report['folder']} were removed while it was being written"
                )
            folder = safe_join(output_dir, report["folder"])
            storage.move(merged_path, f"{folder}/{REPORT_FILE}")
            if stop and stop(report["folder"]):
                yield pa.record_batch({"stopped_at": [report["folder"]]})
                return
            storage.write(f"{folder}/{SUCCESS_MARKER}")


def _assemble_report(
    storage: Storage, staging: str, key: str, copy_id: str | None
) -> str:
    """Return the path of a complete report file in ``staging``, concatenating its part files if needed."""
    if copy_id:
        (merged_path,) = _list_part_files(storage, f"{staging}/copies/copy={copy_id}")
        return merged_path
    folder = f"{staging}/pieces/key={key}"
    merged_path = f"{folder}/{uuid.uuid4().hex}"
    storage.write(f"{merged_path}.header", REPORT_HEADER)
    storage.join(
        [f"{merged_path}.header", *_list_part_files(storage, folder)], merged_path
    )
    return merged_path


def _list_part_files(storage: Storage, folder: str) -> list[str]:
    """List the part files of one report, ordered by partition ID and sequence number."""
    matches = filter(
        None, (re.match(_PART_FILE_PATTERN, name) for name in storage.names(folder))
    )
    return [
        f"{folder}/{match[0]}"
        for match in sorted(matches, key=lambda match: (int(match[1]), int(match[2])))
    ]
