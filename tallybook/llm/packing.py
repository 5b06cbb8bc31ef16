"""Tokenize documents and pack them into training sequences with minimal padding.

``tokenize`` splits documents into chunks, ``pack`` assigns each chunk a sequence and an offset, and
``assemble_sequences`` concatenates the chunks into sequences.
Token ids are stored as bytes: little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from tallybook.llm.corpus import flatten_doc
from tallybook.llm.packing_plan import PackingStrategy, plan_packing
from tallybook.llm.tokens import broadcast_encoder
from tallybook.llm.words import WordIndex, to_binary_array, concat_ranges, slice_bounds
from tallybook.operators.running import with_running_sums
from tallybook.storage.scratch import materialize, materialize_result

DEFAULT_SEQUENCE_LENGTH = 4096

# Lengths are rounded up into at most this many bins, which bounds the plan's size regardless of corpus size.
_NUM_BINS = 512

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("slot_bin", "first_rank", "end_rank", "per_sequence", "first_sequence")


def tokenize(
    docs: DataFrame,
    vocabulary: str | os.PathLike | None = None,
    window: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into chunks every ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``. A null or empty text yields only ``eos_id``, and a very long one yields many chunks. Duplicate rows are
    tokenized separately, null document ids are preserved, other columns are ignored, and empty input yields no chunks.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, end_row in slice_bounds(batch["text"]):
                token_ids, doc_offsets = encoder.value.encode(
                    WordIndex(batch["text"][start_row:end_row])
                )
                token_ids = np.insert(token_ids, doc_offsets[1:], eos_id)
                token_counts = np.diff(doc_offsets) + 1
                chunk_counts = -(-token_counts // window)
                doc_indices = np.repeat(np.arange(end_row - start_row), chunk_counts)
                starts = (
                    concat_ranges(np.zeros_like(token_counts), chunk_counts) * window
                )
                chunk_offsets = np.append(
                    doc_offsets[doc_indices] + doc_indices + starts, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start_row + doc_indices),
                        "start": starts,
                        "length": np.diff(chunk_offsets),
                        "doc_tokens": token_counts[doc_indices],
                        "ids": to_binary_array(token_ids, chunk_offsets),
                    }
                )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack(
    chunks: DataFrame, window: int = DEFAULT_SEQUENCE_LENGTH, depth: int = 3
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequences have no gaps and fit in ``window``.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; any other length raises
    ``ValueError``. Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are
    overwritten. Duplicate rows are packed separately, and empty input yields no sequences. The planner combines up to
    ``depth`` chunks per sequence, and the remainder is packed greedily.

    Only the length histogram is collected to the driver. Chunks in each bin are ranked by id and start, in parallel
    even for very large bins. A chunk's rank determines its sequence, so ties in length are broken deterministically.
    """
    indexed_chunks = materialize(
        chunks.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("doc")
        )
    )
    chunk_lengths = indexed_chunks.select(
        "piece", "doc.doc_id", "doc.start", "doc.length"
    )
    assigned_chunks = indexed_chunks.join(
        materialize_result(lambda: _places(chunk_lengths, window, depth)).hint(
            "shuffle_hash"
        ),
        "piece",
    )
    return flatten_doc(
        assigned_chunks, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def assemble_sequences(
    packed: DataFrame, window: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its chunks' ``doc_ids`` and ``lengths``, and ``ids``.

    Token ids are padded to ``window`` unless their count is a power of two, which a trainer can batch without padding.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )


def _places(chunk_lengths: DataFrame, window: int, depth: int) -> DataFrame:
    bin_width = -(-window // _NUM_BINS)
    capacity = window // bin_width
    # If the bin width does not divide the window evenly, treat the longest chunks as filling the whole window.
    size_in_bins = least(ceil(col("length") / bin_width), lit(capacity))
    binned = chunk_lengths.withColumn(
        "bin", when(col("length").between(1, window), size_in_bins)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in binned.groupBy("bin").count().collect():
        if size is None:
            raise ValueError(f"{count} pieces do not have a length from 1 to {window}")
        histogram[size] = count
    slots = np.array(list(_slots(plan_packing(histogram, depth))), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slot_table = chunk_lengths.sparkSession.createDataFrame(
        pa.table(list(slots.T), _SLOT_COLUMNS)
    )

    ranked = with_running_sums(
        binned, ["bin"], ["doc_id", "start", "piece"], {"rank": lit(1)}
    )
    in_slot = (col("bin") == col("slot_bin")) & col("rank").between(
        col("first_rank"), col("end_rank") - 1
    )
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("bin", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranked.join(broadcast(slot_table), in_slot)
        .withColumn("sequence_id", sequence_id)
        .select(
            "piece",
            "sequence_id",
            coalesce(F.sum("length").over(preceding_rows), lit(0)).alias("offset"),
        )
    )


def _slots(strategies: list[PackingStrategy]) -> Iterator[tuple[int, ...]]:
    """Yield a row for each size in each strategy, mapping a range of 1-based chunk ranks to target sequences."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for size_counts, num_sequences in strategies:
        for size, per_sequence in size_counts.items():
            yield size, assigned_counts[size] + 1, assigned_counts[
                size
            ] + 1 + per_sequence * num_sequences, per_sequence, first_sequence
            assigned_counts[size] += per_sequence * num_sequences
        first_sequence += num_sequences
