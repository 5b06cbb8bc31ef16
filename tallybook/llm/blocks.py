"""Compute corpus-wide document frequencies of word-scale keys, such as shingles, without one Spark row per key.

Documents are shuffled once, into blocks of a few megabytes. Each block pre-aggregates its keys and sends them, packed
at four bytes per key, to the buckets that count them. Buckets respond only for keys that occur in multiple documents.
As the corpus grows, the number of blocks and buckets increases while their size stays constant.

If every block wrote to every bucket, the message count would be quadratic in the corpus size, so fan-out is capped.
Beyond the cap, intermediate relays form an aggregation tree: each relay merges the counts from a group of senders for a
range of buckets, forwards them in narrower ranges, and later routes the responses back. However frequent a key is, a
bucket or relay receives it only once per sender.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod

from tallybook.llm.words import to_binary_array, sizes_to_offsets, find_run_starts
from tallybook.session import task_count

_BLOCK_BYTES = 2 << 20
_BLOCKS_PER_TASK = 16

# At this bucket size, about one key in 4,000 has a 32-bit hash collision and is counted together with another key.
_KEYS_PER_BUCKET = 1 << 20

# Maximum number of next-level peers that a block, relay or bucket exchanges messages with.
_FAN_OUT = 1024

# Between relays, ``block`` is the sender ID, ``bucket`` is the ID of a bucket range, and keys use the full 64 bits.
_MESSAGE_SCHEMA = "block long, bucket long, keys binary, holders binary, tags binary"
_HALF_KEY_BITS = np.uint64(32)


class KeyCounts(NamedTuple):
    """Sorted distinct keys, with each key's document count (``holders``) and, optionally, its minimum tag."""

    keys: np.ndarray
    holders: np.ndarray
    tags: np.ndarray = np.zeros(0, np.int64)

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys, first in ``keys`` and then in ``self.keys``."""
        indices = np.searchsorted(self.keys, keys)
        matches = np.flatnonzero(indices < len(self.keys))
        matches = matches[self.keys[indices[matches]] == keys[matches]]
        return matches, indices[matches]


@dataclass(frozen=True)
class Grid:
    """The partitioning of a corpus: its number of blocks, buckets and tasks."""

    blocks: int
    buckets: int
    tasks: int

    @classmethod
    def sized_for(cls, docs: DataFrame, text_bytes: int, bytes_per_key: int) -> "Grid":
        num_blocks = text_bytes // _BLOCK_BYTES
        num_tasks = max(task_count(docs.sparkSession), num_blocks // _BLOCKS_PER_TASK)
        return cls(
            max(num_blocks, 2 * num_tasks),
            max(text_bytes // bytes_per_key // _KEYS_PER_BUCKET, num_tasks),
            num_tasks,
        )

    def deal(self, docs: DataFrame, partition_key: Column) -> DataFrame:
        """Add a ``block`` column and repartition by it. Within a query, all passes over the result reuse the shuffle."""
        return docs.withColumn(
            "block", pmod(partition_key, lit(self.blocks))
        ).repartition(self.tasks, "block")

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a key with the bucket ID in its upper 32 bits and the hash's lower 32 bits below."""
        upper_mask = np.uint64(0xFFFFFFFF00000000)
        return (hashes >> _HALF_KEY_BITS) * np.uint64(
            self.buckets
        ) & upper_mask | hashes & ~upper_mask

    def shared_keys(
        self, blocks: DataFrame, count_keys: Callable[[pa.Table], KeyCounts]
    ) -> DataFrame:
        """For each block, return the corpus-wide counts of its keys that occur in two or more documents."""

        def build_requests(block: pa.Table) -> pa.Table:
            return self._report(
                block["block"][0].as_py(), count_keys(block), self.relay_levels
            )

        return self._count(
            blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA),
            self.relay_levels,
        )

    def revisit(
        self,
        blocks: DataFrame,
        updates: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``blocks`` and ``updates`` by block, and apply ``process_block`` to each pair of groups."""
        updates_by_block = updates.repartition(self.tasks, "block").groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(updates_by_block)
            .applyInArrow(process_block, schema)
        )

    @property
    def relay_levels(self) -> int:
        return next(
            levels
            for levels in count()
            if _FAN_OUT ** (levels + 1) >= max(self.blocks, self.buckets)
        )

    def _per_level(self, total: int) -> int:
        """Return the smallest per-level fan-out that reaches ``total`` across all levels."""
        levels = self.relay_levels + 1
        return next(
            fan_out
            for fan_out in count(math.floor(total ** (1 / levels)))
            if fan_out**levels >= total
        )

    def _report(
        self, sender_id: int, key_counts: KeyCounts, remaining_levels: int
    ) -> pa.Table:
        """Build one request message for each bucket range in which ``key_counts`` has keys."""
        range_ids = (key_counts.keys >> _HALF_KEY_BITS).view(
            np.int64
        ) // self._per_level(self.buckets) ** remaining_levels
        starts = find_run_starts(range_ids)
        offsets = np.append(starts, len(range_ids))
        return _build_messages(
            np.full(len(starts), sender_id),
            range_ids[starts],
            offsets,
            key_counts,
            "<u8" if remaining_levels else "<u4",
        )

    def _count(self, requests: DataFrame, remaining_levels: int) -> DataFrame:
        """Aggregate ``requests`` through the remaining relay levels and return the responses."""
        if not remaining_levels:
            return (
                requests.repartition(self.tasks, "bucket")
                .groupBy("bucket")
                .applyInArrow(_aggregate_bucket, _MESSAGE_SCHEMA)
            )

        def group_by_relay(
            cells: DataFrame, senders_per_group: int, ranges_per_group: int
        ) -> GroupedData:
            group_keys = {
                "relay": expr(f"block div {senders_per_group}"),
                "range": expr(f"bucket div {ranges_per_group}"),
            }
            return (
                cells.withColumns(group_keys)
                .repartition(self.tasks, *group_keys)
                .groupBy(*group_keys)
            )

        def merge_and_forward(cells: pa.Table) -> pa.Table:
            return self._report(
                cells["relay"][0].as_py(),
                _merge_key_counts(_unpack_messages(cells)[1]),
                remaining_levels - 1,
            )

        grouped_requests = group_by_relay(requests, self._per_level(self.blocks), 1)
        responses = self._count(
            grouped_requests.applyInArrow(merge_and_forward, _MESSAGE_SCHEMA),
            remaining_levels - 1,
        )
        grouped_responses = group_by_relay(responses, 1, self._per_level(self.buckets))
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            _relay_responses, _MESSAGE_SCHEMA
        )


def unpack_responses(cells: pa.Table) -> KeyCounts:
    """Deserialize one block's rows of the ``Grid.shared_keys`` output."""
    cells = cells.sort_by("bucket")
    sizes, (keys, doc_counts, tags) = _unpack_messages(cells)
    if keys.dtype == np.uint32:
        keys = (
            np.repeat(
                cells["bucket"].to_numpy().view(np.uint64) << _HALF_KEY_BITS, sizes
            )
            | keys
        )
    return KeyCounts(keys, doc_counts, tags)


def _aggregate_bucket(cells: pa.Table) -> pa.Table:
    """Aggregate one bucket's requests and respond to each, preserving its key order."""
    sizes, (keys, doc_counts, tags) = _unpack_messages(cells)
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << _HALF_KEY_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_pairs.astype(np.uint32)
    starts = find_run_starts(sorted_pairs >> _HALF_KEY_BITS)
    run_sizes = np.diff(starts, append=len(keys))

    def aggregate_by_key(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        aggregated = np.empty_like(values)
        aggregated[order] = np.repeat(
            reducer.reduceat(values[order], starts), run_sizes
        )
        return aggregated

    totals = aggregate_by_key(np.add, doc_counts.astype(np.int64))
    shared_indices = np.flatnonzero(totals > 1)
    shared_counts = KeyCounts(
        keys[shared_indices],
        totals[shared_indices],
        aggregate_by_key(np.minimum, tags)[shared_indices] if len(tags) else tags,
    )
    return _build_responses(cells, sizes, shared_indices, shared_counts)


def _merge_key_counts(partials: KeyCounts) -> KeyCounts:
    """Merge concatenated partial counts into one entry per key."""
    order = np.argsort(partials.keys, kind="stable")
    starts = find_run_starts(partials.keys[order])
    tags = (
        np.minimum.reduceat(partials.tags[order], starts)
        if len(partials.tags)
        else partials.tags
    )
    return KeyCounts(
        partials.keys[order[starts]],
        np.add.reduceat(partials.holders[order].astype(np.int64), starts),
        tags,
    )


def _relay_responses(cells: pa.Table, answers: pa.Table) -> pa.Table:
    """Respond to a relay's incoming requests, using the ``answers`` it received from the next level."""
    sizes, requests = _unpack_messages(cells)
    global_counts = unpack_responses(answers)
    shared_indices, global_indices = global_counts.locate(requests.keys)
    tags = (
        global_counts.tags[global_indices]
        if len(global_counts.tags)
        else global_counts.tags
    )
    return _build_responses(
        cells,
        sizes,
        shared_indices,
        KeyCounts(
            requests.keys[shared_indices], global_counts.holders[global_indices], tags
        ),
    )


def _build_responses(
    cells: pa.Table, sizes: list[int], shared_indices: np.ndarray, answers: KeyCounts
) -> pa.Table:
    """Pack ``answers`` for the keys at ``shared_indices`` in ``cells``, reusing each request's block and bucket."""
    offsets = np.searchsorted(shared_indices, sizes_to_offsets(sizes))
    responses = _build_messages(
        cells["block"].to_numpy(),
        cells["bucket"].to_numpy(),
        offsets,
        answers,
        answers.keys.dtype.str,
    )
    return responses.filter(np.diff(offsets) > 0)


def _build_messages(
    blocks: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    key_counts: KeyCounts,
    key_dtype: str,
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array(blocks, pa.int64()),
            "bucket": buckets,
            "keys": _pack_keys(key_counts.keys.astype(key_dtype), offsets),
            "holders": to_binary_array(
                np.minimum(key_counts.holders, 0xFFFFFFFF).astype("<u4"), offsets
            ),
            "tags": to_binary_array(
                key_counts.tags.astype("<i8"), np.minimum(offsets, len(key_counts.tags))
            ),
        }
    )


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each message's keys. For 64-bit keys, lower halves precede upper halves, whose runs compress well."""
    lower = to_binary_array(keys.astype("<u4"), offsets)
    if keys.dtype == np.uint32:
        return lower
    upper = to_binary_array((keys >> _HALF_KEY_BITS).astype("<u4"), offsets)
    return pc.binary_join_element_wise(lower, upper, pa.scalar(b"", lower.type))


def _unpack_messages(cells: pa.Table) -> tuple[list[int], KeyCounts]:
    def concat_buffers(buffers: Iterable[bytes], dtype: str = "<u4") -> np.ndarray:
        return np.frombuffer(b"".join(buffers), dtype)

    packed_keys, packed_counts, packed_tags = (
        cells[name].to_pylist() for name in KeyCounts._fields
    )
    keys = concat_buffers(
        key_bytes[: len(count_bytes)]
        for key_bytes, count_bytes in zip(packed_keys, packed_counts)
    )
    upper = concat_buffers(
        key_bytes[len(count_bytes) :]
        for key_bytes, count_bytes in zip(packed_keys, packed_counts)
    )
    if len(upper):
        keys = upper.astype(np.uint64) << _HALF_KEY_BITS | keys
    return [len(count_bytes) // 4 for count_bytes in packed_counts], KeyCounts(
        keys, concat_buffers(packed_counts), concat_buffers(packed_tags, "<i8")
    )
