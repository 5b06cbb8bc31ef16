"""Parse formatted conversations to verify that formatting is lossless and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.chat_template import parse_turns, unescape
from tallybook.session import task_count

_AUDIT_COLUMN_TYPES = {
    "conv_id": "int64",
    "n_turns": "int64",
    "turns_sha256": "string",
    "loss_chars": "int64",
    "loss_sha256": "string",
    "formatted_chars": "int64",
    "n_windows": "int64",
}
_ROWS_PER_BATCH = 1000


def audit_windows(windows: DataFrame) -> DataFrame:
    """Return one audit row per conversation, computed only from the output of ``format_conversations``.

    ``turns_sha256`` hashes each turn once, as role, newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text in the loss spans. Hashing is order-dependent, so a conversation's windows are streamed through
    a single task, without being held in memory all at once.
    """
    schema = pa.schema(_AUDIT_COLUMN_TYPES)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        audit_rows = (
            (conv_id, *_audit_conversation(conv_windows))
            for conv_id, conv_windows in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audit_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema)

    return (
        windows.repartition(task_count(windows.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(audit_partition, from_arrow_schema(schema))
    )


def _audit_conversation(windows: Iterable[dict]) -> tuple[int, str, int, str, int, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
