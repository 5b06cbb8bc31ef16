"""Read CSV files directly in executor tasks. Paths come from a DataFrame and are never collected to the driver."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallybook.frames import spread
from tallybook.operators.deliveries import DELIVERY_COLUMNS, layout_status
from tallybook.sources.headers import read_header
from tallybook.storage.files import ArrowStorage, get_storage
from tallybook.storage.paths import safe_join

# Files are read in blocks of this size, so that large files are split across tasks.
BLOCK_BYTES = 8 * 1024 * 1024

_LAYOUT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "ready": pa.bool_(),
        "body_start": pa.int64(),
        "size": pa.int64(),
        "lines_before": pa.int64(),
        "positions": pa.struct(dict.fromkeys(DELIVERY_COLUMNS, pa.int32())),
        "field_count": pa.int32(),
        "header_digest": pa.string(),
        "only_returns": pa.bool_(),
    }
)


def read_layouts(files: DataFrame, root: str) -> DataFrame:
    """Read the header of each ``ready`` file and record the file's layout at read time.

    Adds the header columns of :func:`~tallybook.operators.deliveries.with_layout`, the offset just past the header
    (``body_start``), the number of lines before that offset (``lines_before``), and the file ``size``.
    ``only_returns`` is true if CR-only line endings cause the entire file to be parsed as the header.
    """
    read_fn = partial(_read_headers, get_storage(files.sparkSession, root), root)
    layouts = spread(files.select("file_path", "ready"), "file_path").mapInArrow(
        read_fn, from_arrow_schema(_LAYOUT_SCHEMA)
    )
    return layouts.withColumn("status", layout_status())


def with_body(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES, min_tasks: int = 1
) -> DataFrame:
    """Add the text from ``body_start`` onward as ``body``: one row per block of complete lines, at least one per file."""
    offsets = sequence(
        "body_start", greatest("body_start", col("size") - 1), lit(block_bytes)
    )
    blocks = spread(
        files.withColumn("body_start", explode(offsets)),
        "file_path",
        "body_start",
        min_tasks=min_tasks,
    )
    read_fn = partial(
        _read_blocks, get_storage(files.sparkSession, root), root, block_bytes
    )
    return blocks.mapInArrow(
        read_fn, StructType(list(files.schema)).add("body", "string")
    )


def _read_headers(
    storage: ArrowStorage, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = batch.to_pylist()
        for record in (record for record in records if record["ready"]):
            with storage.open(safe_join(root, record["file_path"])) as file:
                header = read_header(file, DELIVERY_COLUMNS)
                record.update(
                    header._asdict() if header else {},
                    body_start=file.tell(),
                    size=file.raw.size(),
                )
                record["only_returns"] = (
                    header is not None and header.has_return and not file.read(1)
                )
        yield pa.RecordBatch.from_pylist(records, _LAYOUT_SCHEMA)


def _read_blocks(
    storage: ArrowStorage,
    root: str,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each block. A line that spans a boundary belongs to the earlier block."""
    for batch in batches:
        for index, block in enumerate(
            batch.select(["file_path", "body_start", "size"]).to_pylist()
        ):
            start, body = block["body_start"], b""
            end = min(start + block_bytes, block["size"])
            if start < end:
                with storage.open(safe_join(root, block["file_path"])) as file:
                    file.seek(start - 1)
                    file.readline(end - start + 1)
                    body = file.read(max(end - file.tell(), 0))
                    if body and not body.endswith(b"\n"):
                        body += file.readline()
            yield batch.slice(index, 1).append_column(
                "body", pa.array([body.decode(errors="replace")])
            )
