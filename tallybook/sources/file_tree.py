"""Recursive file listing as a DataFrame.

Spark's file sources cannot list a landing folder. They return no row for an empty file, which most marker files
are, and they skip names that start with ``_`` or ``.``.
"""

import re
import time
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    left,
    length,
    lit,
    md5,
    right,
    when,
)

from tallybook.frames import spread
from tallybook.storage.files import HadoopStorage, Storage, get_storage
from tallybook.storage.path_work import map_paths
from tallybook.storage.paths import safe_join, qualify_path
from tallybook.storage.scratch import materialize, scratch_scope

# How long a task keeps descending into subfolders. This is roughly the cost of redistributing them across tasks.
WALK_TIME_BUDGET_SECONDS = 1.0

# Maximum number of files, and of pending folders, that a task buffers, regardless of folder size.
_ENTRIES_PER_BATCH = 10_000

_WILDCARD = re.compile(r"[*?[{]")


def list_files(
    spark: SparkSession,
    root: str,
    descent_seconds: float = WALK_TIME_BUDGET_SECONDS,
    follow_links: bool = False,
) -> DataFrame:
    """Return a snapshot of all files at any depth under ``root``, as a relative ``file_path`` column.

    File entries are materialized by the task that lists them and are never shuffled. Only folders left unvisited when
    the time budget expires are repartitioned for another pass, so a flat or small tree takes a single stage.

    Symlinks to folders are followed only with ``follow_links``, since one like ``latest`` would list its files twice.
    """
    root = qualify_path(spark, root)
    storage = get_storage(spark, root)
    if not storage.is_folder(root):
        raise FileNotFoundError(f"no folder {root}")
    list_entries = partial(_open_folders, storage, root, descent_seconds, follow_links)
    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    files = None
    while True:
        entries = map_paths(
            storage, folders, list_entries, "file_path string, is_folder boolean"
        )
        observation = Observation()
        entries = materialize(
            entries.observe(observation, count_if("is_folder").alias("folders"))
        )
        new_files = entries.filter(~col("is_folder")).select("file_path")
        files = new_files if files is None else files.union(new_files)
        if not observation.get.get("folders"):
            return files
        folders = spread(entries.filter("is_folder").select("file_path"), "file_path")


def is_glob(path: str) -> bool:
    return bool(_WILDCARD.search(path))


def split_glob(pattern: str) -> tuple[str, str]:
    """Split a glob with ``*``, ``?``, ``[a-z]`` or ``{a,b}`` into its base folder and a regex for relative paths."""
    root = pattern[: _WILDCARD.search(pattern).start()].rpartition("/")[0]

    def translate(token: re.Match) -> str:
        text = token.group()
        if text.startswith("{") and text.endswith("}"):
            return (
                "(?:"
                + "|".join(to_regex(choice) for choice in text[1:-1].split(","))
                + ")"
            )
        if text.startswith("[") and text.endswith("]"):
            return re.sub(r"^\[!", "[^", text)
        return {"*": "[^/]*", "?": "[^/]"}.get(text, re.escape(text))

    def to_regex(glob: str) -> str:
        return re.sub(r"(?s)\{[^}]*\}|\[[^]]+\]|.", translate, glob)

    return root, to_regex(pattern[len(root) + 1 :])


def unpack_files(files: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` as a UTF-8 file at its ``file_path`` under ``root``."""
    root = qualify_path(files.sparkSession, root)
    files = files.select("file_path", "file_text")
    storage = get_storage(files.sparkSession, root)
    storage.make_folder(root)
    if isinstance(storage, HadoopStorage):
        with scratch_scope(), storage.staging(root) as staging:
            _force_evaluation(
                map_paths(
                    storage,
                    _stage_files(files, staging),
                    partial(_move_files, storage, root),
                    "file_path string",
                )
            )
    else:
        _force_evaluation(
            map_paths(
                storage, files, partial(_write_files, storage, root), "file_path string"
            )
        )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _stage_files(files: DataFrame, staging: str) -> DataFrame:
    """Write each file to its own staging folder with Spark, and return that ``folder``, or null for an empty file.

    Spark's text writer appends a separator to every value. To preserve the content, this runs one write per distinct
    last character, which is nearly always a line feed, using that character as the separator.
    """
    text = col("file_text")
    last_char = col("ending")
    staging_columns = {
        "ending": right(text, lit(1)),
        "file_text": left(text, length(text) - 1),
        "file": md5("file_path"),
    }
    files = materialize(
        files.withColumns(staging_columns).sortWithinPartitions(last_char)
    )
    for (separator,) in (
        files.select(last_char).filter(last_char != "").distinct().collect()
    ):
        writer = (
            files.filter(last_char == separator)
            .select("file", text)
            .write.partitionBy("file")
        )
        writer.text(f"{staging}/{separator.encode().hex().upper()}", lineSep=separator)
    folder = concat(lit(f"{staging}/"), F.hex(last_char), lit("/file="), "file")
    return files.select("file_path", when(last_char != "", folder).alias("folder"))


def _open_folders(
    storage: Storage,
    root: str,
    descent_seconds: float,
    follow_links: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    start_folders = (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    )
    entries = _walk(
        storage, root, start_folders, time.monotonic() + descent_seconds, follow_links
    )
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*entry_batch)), names=["file_path", "is_folder"])


def _walk(
    storage: Storage,
    root: str,
    start_folders: Iterable[str],
    deadline: float,
    follow_links: bool,
) -> Iterator[tuple[str, bool]]:
    """List ``start_folders``, descending until ``deadline``. Yield ``(path, is_folder)`` for files and unvisited folders."""
    pending: deque[str] = deque()

    def scan_folder(folder: str) -> Iterator[tuple[str, bool]]:
        for name, is_folder in storage.entries(safe_join(root, folder)):
            path = folder + name
            if not is_folder:
                yield path, False
            elif follow_links or not storage.is_link(safe_join(root, path)):
                pending.append(f"{path}/")
                if len(pending) > _ENTRIES_PER_BATCH:
                    yield pending.pop(), True

    for folder in start_folders:
        yield from scan_folder(folder)
    while pending and time.monotonic() < deadline:
        yield from scan_folder(pending.popleft())
    yield from ((folder, True) for folder in pending)


def _write_files(
    storage: Storage, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, text in zip(batch["file_path"], batch["file_text"]):
            storage.write(safe_join(root, file_path.as_py()), text.as_buffer())
        yield batch.select(["file_path"])


def _move_files(
    storage: Storage, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, folder in zip(
            batch["file_path"].to_pylist(), batch["folder"].to_pylist()
        ):
            if folder:
                (name,) = (
                    name for name in storage.names(folder) if name.startswith("part-")
                )
                storage.move(f"{folder}/{name}", safe_join(root, file_path))
            else:
                storage.write(safe_join(root, file_path))
        yield batch.select(["file_path"])
