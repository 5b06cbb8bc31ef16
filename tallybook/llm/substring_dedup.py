"""Remove passages that occur in an earlier document, by matching against suffix automata of reference shards.

Matching every document against every shard would take quadratic time, so text is routed only to the shard that can
match it:

1. Each window of words has a minimizer, the minimum hash of its shorter n-grams. Equal windows have equal minimizers,
   so a window whose minimizer occurs in no other document is skipped.
2. The most frequent passages form one reference shard of bounded size, whose automaton is broadcast. The remaining
   windows are matched against it map-side, which handles boilerplate without a shuffle.
3. Unmatched windows are shuffled to a shard determined by their minimizer. Within a shard, each document is matched in
   order against the automaton of the earlier documents, and its unmatched passages are then added to the automaton.

Hashes are only used for routing. Matching compares the words themselves, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, length, octet_length, xxhash64

from tallybook.llm.blocks import Grid, KeyCounts, unpack_responses
from tallybook.llm.shipping import CachedBroadcast
from tallybook.llm.suffix_automaton import SuffixAutomaton
from tallybook.llm.words import (
    WordIndex,
    coverage_mask,
    concat_ranges,
    update_rolling_hash,
    find_run_starts,
    splitmix64,
    slice_bounds,
)

# Shard ids are derived from document segments of this many words, so that a copied passage spans few shards.
_STRETCH = 256

# The broadcast shard holds chunks of passages that occur in at least this many texts within a few megabytes of corpus.
_SAMPLE_BYTES = 4 << 20
_MIN_SAMPLE_DOC_FREQUENCY = 3
_PIECE_WINDOWS = 128
_PIECE_BYTES = 4096

_NO_ID = np.iinfo(np.int64).max
_ROWS_PER_BATCH = 10_000

_ROUTED_SCHEMA = (
    "shard long, doc_id long, block long, start long, windows long, passage binary"
)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _Passage(NamedTuple):
    """A run of consecutive windows in a document, beginning at word index ``start`` within its block."""

    doc_id: int
    block: int
    start: int
    text: bytes


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 13,
    broadcast_pieces: int = 512,
    crowded_holders: int = 1000,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the maximal spans ``removed``, as word
    indices with the end exclusive. Matches are computed on the original input, and words are compared exactly. A text
    with nothing removed is returned unchanged, including null and empty texts; otherwise its remaining segments are
    joined by a space.

    Every row is returned, regardless of length. Duplicates within a text, or among rows that share an id, are ignored.
    Null ids sort last. Other columns are ignored. Empty input gives empty output.

    The last two arguments only affect how work is distributed. At most ``broadcast_pieces`` chunks of 4 KB are
    broadcast. A minimizer in more than ``crowded_holders`` documents is a hot key that would skew its shard, so its
    windows are first matched within each block, and the unmatched ones are then partitioned by their own hash.
    """
    if window < 2:
        raise ValueError("a window has at least 2 words")
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    grid = Grid.sized_for(
        texts_df,
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0,
        bytes_per_key=24,
    )
    common_automaton = CachedBroadcast(
        docs.sparkSession,
        _build_common_passage_automaton(texts_df, window, broadcast_pieces),
    )

    def count_minimizers(rows: pa.Table) -> KeyCounts:
        return _DocumentBlock(rows, window).tally(grid)

    def route_windows(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _DocumentBlock(rows, window).route(
            grid, unpack_responses(responses), common_automaton.value, crowded_holders
        )

    def remove_matches(rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _DocumentBlock(rows, window).cut(
            matches["start"].to_numpy(), matches["windows"].to_numpy()
        )

    blocks = grid.deal(texts_df, xxhash64("doc_id"))
    matches_df = (
        grid.revisit(
            blocks,
            grid.shared_keys(blocks, count_minimizers),
            route_windows,
            _ROUTED_SCHEMA,
        )
        .repartition(grid.tasks, "shard")
        .sortWithinPartitions("shard", isnull("passage"), "doc_id")
        .mapInArrow(
            partial(_match_in_shards, window=window),
            "block long, start long, windows long",
        )
    )
    return grid.revisit(blocks, matches_df, remove_matches, _RESULT_SCHEMA)


class _DocumentBlock:
    """A block's documents, sorted deterministically so that word indices are the same in every pass.

    A window is identified by the index of its first word. No window starts at a text's last word, so consecutive
    windows always belong to the same text.
    """

    def __init__(self, rows: pa.Table, window: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["block"][0].as_py()
        self._ids = self._rows["doc_id"].fill_null(_NO_ID).to_numpy()
        self._words = WordIndex(self._rows["text"])
        self._window = window

    def tally(self, grid: Grid) -> KeyCounts:
        """Count documents per minimizer and tag each with a containing segment's hash. The minimum tag is its shard."""
        starts, _, keys = self._minimizers(grid)
        text_indices = self._words.text_of[starts]
        segments = (starts - self._words.first[text_indices]) // _STRETCH
        tags = splitmix64(
            update_rolling_hash(
                self._ids[text_indices].view(np.uint64), segments.view(np.uint64)
            )
        ).view(np.int64)
        order = np.argsort(keys, kind="stable")
        keys, run_starts = keys[order], find_run_starts(keys[order])
        doc_counts = np.diff(
            np.searchsorted(
                find_run_starts(keys, text_indices[order]),
                np.append(run_starts, len(keys)),
            )
        )
        return KeyCounts(
            keys[run_starts], doc_counts, np.minimum.reduceat(tags[order], run_starts)
        )

    def route(
        self,
        grid: Grid,
        shared_keys: KeyCounts,
        common_automaton: SuffixAutomaton,
        crowded_holders: int,
    ) -> pa.Table:
        """Assign runs of candidate windows to shards. Runs that are already matched get a null passage."""
        starts, sizes, keys = self._minimizers(grid)
        run_indices, key_indices = shared_keys.locate(keys)
        windows = concat_ranges(starts[run_indices], sizes[run_indices])
        key_indices = np.repeat(key_indices, sizes[run_indices])
        shards = shared_keys.tags[key_indices]
        is_hot = shared_keys.holders[key_indices] > crowded_holders

        passages = self._passages(windows)
        is_matched = _concat_flags(
            common_automaton.seen_before(p.text.split(), self._window, p.doc_id)
            for p in passages
        )
        if (is_hot := is_hot & ~is_matched).any():
            local_matches = _match_in_order(
                self._passages(windows[is_hot]), self._window
            )
            is_matched[is_hot] = _concat_flags(seen for _, seen in local_matches)
            shards[is_hot] = self._words.gram_hashes(self._window)[
                windows[is_hot]
            ].view(np.int64)

        shards[is_matched] = self._number
        run_starts = find_run_starts(
            windows - np.arange(len(windows)), shards, is_matched
        )
        starts = windows[run_starts]
        sizes = np.diff(run_starts, append=len(windows))
        texts = self._words.passages(starts, sizes + self._window - 1)
        return pa.table(
            {
                "shard": shards[run_starts],
                "doc_id": self._ids[self._words.text_of[starts]],
                "block": np.full(len(starts), self._number),
                "start": starts,
                "windows": sizes,
                "passage": pa.array(texts, pa.binary(), mask=is_matched[run_starts]),
            }
        )

    def cut(self, starts: np.ndarray, window_counts: np.ndarray) -> pa.Table:
        """Remove the words covered by the given runs of windows from the block's documents."""
        words = self._words
        removed_mask = coverage_mask(
            starts, window_counts + self._window - 1, len(words.starts)
        )
        n_removed = words.per_text(removed_mask)
        texts = list(words.texts)
        spans = [[] for _ in words.texts]
        for index in np.flatnonzero(n_removed).tolist():
            offset = words.first[index]
            text_mask = removed_mask[words.first[index] : words.first[index + 1]]
            run_starts = find_run_starts(text_mask)
            run_ends = np.append(run_starts[1:], len(text_mask))
            is_removed = text_mask[run_starts]
            texts[index] = b" ".join(
                words.passages(
                    offset + run_starts[~is_removed],
                    (run_ends - run_starts)[~is_removed],
                )
            )
            spans[index] = list(
                zip(run_starts[is_removed].tolist(), run_ends[is_removed].tolist())
            )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "text": pa.array(
                    texts, pa.binary(), mask=self._rows["text"].is_null().to_numpy()
                ).view(pa.string()),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.array(spans, _SPANS_TYPE),
            }
        )

    def _minimizers(self, grid: Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and key of each run of consecutive windows that have the same minimizer."""
        ngram_size = (self._window + 1) // 2
        ngram_hashes = self._words.gram_hashes(ngram_size)
        min_hashes = ngram_hashes.copy()
        for offset in range(1, self._window - ngram_size + 1):
            np.minimum(
                min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
            )
        windows = np.flatnonzero(self._words.remaining >= self._window)
        min_hashes = min_hashes[windows]
        run_starts = find_run_starts(windows - np.arange(len(windows)), min_hashes)
        return (
            windows[run_starts],
            np.diff(run_starts, append=len(windows)),
            grid.keys(splitmix64(min_hashes[run_starts])),
        )

    def _passages(self, windows: np.ndarray) -> list[_Passage]:
        starts, sizes = _find_consecutive_runs(windows)
        texts = self._words.passages(starts, sizes + self._window - 1)
        doc_ids = self._ids[self._words.text_of[starts]].tolist()
        return [
            _Passage(doc_id, self._number, start, text)
            for doc_id, start, text in zip(doc_ids, starts.tolist(), texts)
        ]


def _match_in_order(
    passages: Iterable[_Passage], window: int
) -> Iterator[tuple[_Passage, list[bool]]]:
    """Yield each passage with flags for its windows that occur in an earlier document. Input must be sorted by id."""
    automaton = SuffixAutomaton()
    prev_doc_id, unmatched_runs = None, []
    for doc_id, doc_passages in groupby(passages, attrgetter("doc_id")):
        for words in unmatched_runs:
            automaton.add(words, prev_doc_id)
        prev_doc_id, unmatched_runs = doc_id, []
        for passage in doc_passages:
            words = passage.text.split()
            seen = automaton.seen_before(words, window, doc_id)
            unmatched_runs.extend(
                words[start : start + size + window - 1]
                for start, size in _iter_flag_runs(False, seen)
            )
            yield passage, seen


def _match_in_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of matched windows in the routed rows, which must be sorted by shard and document."""

    def iter_matches() -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (_, already_matched), group in groupby(
            rows, lambda row: (row[0], row[5] is None)
        ):
            if already_matched:
                yield from map(itemgetter(2, 3, 4), group)
                continue
            for passage, seen in _match_in_order(
                (_Passage(*row[1:4], row[5]) for row in group), window
            ):
                yield from (
                    (passage.block, passage.start + start, size)
                    for start, size in _iter_flag_runs(True, seen)
                )

    matches = iter_matches()
    while chunk := list(islice(matches, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), ["block", "start", "windows"]
        )


def _build_common_passage_automaton(
    texts_df: DataFrame, window: int, max_chunks: int
) -> SuffixAutomaton:
    """Build an automaton of the ``max_chunks`` chunks matching the most windows. The choice only affects speed."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"], _SAMPLE_BYTES):
                yield _find_local_common_passages(
                    batch[start:end].sort_by("doc_id"), window
                )

    top_chunks_df = (
        texts_df.filter(col("doc_id").isNotNull())
        .mapInArrow(find_candidates, "doc_id long, passage binary, repeats long")
        .filter(length("passage") <= _PIECE_BYTES)
        .groupBy("passage")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("repeats").alias("repeats"))
        .orderBy(desc("repeats"), "passage")
        .limit(max_chunks)
    )
    automaton = SuffixAutomaton()
    for chunk in sorted(top_chunks_df.collect(), key=itemgetter("doc_id")):
        automaton.add(bytes(chunk.passage).split(), chunk.doc_id)
    return automaton


def _find_local_common_passages(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return chunks of passages that several ``rows`` share, going by hash, each taken from its first occurrence."""
    words = WordIndex(rows["text"])
    windows = np.flatnonzero(words.remaining >= window)
    # Pack each window's index into the low bits of its hash, so one plain sort groups windows and preserves their order.
    index_bits = np.uint64(len(words.starts).bit_length())
    packed = np.sort(
        words.gram_hashes(window)[windows] << index_bits | windows.view(np.uint64)
    )
    hashes = packed >> index_bits
    positions = (packed ^ hashes << index_bits).view(np.int64)
    run_starts = find_run_starts(hashes)
    doc_counts = np.diff(
        np.searchsorted(
            find_run_starts(hashes, words.text_of[positions]),
            np.append(run_starts, len(hashes)),
        )
    )
    repeats = np.zeros(len(words.starts), np.int64)
    repeats[positions[run_starts]] = np.where(
        doc_counts >= _MIN_SAMPLE_DOC_FREQUENCY, doc_counts - 1, 0
    )

    starts, sizes = _find_consecutive_runs(np.flatnonzero(repeats))
    chunk_counts = -(-sizes // _PIECE_WINDOWS)
    ends = np.repeat(starts + sizes, chunk_counts)
    starts = (
        np.repeat(starts, chunk_counts)
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _PIECE_WINDOWS
    )
    sizes = np.minimum(ends - starts, _PIECE_WINDOWS)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(words.text_of[starts]),
            "passage": pa.array(
                words.passages(starts, sizes + window - 1), pa.binary()
            ),
            "repeats": np.add.reduceat(repeats, starts),
        }
    )


def _find_consecutive_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of consecutive integers in ``values``, which must be ascending."""
    run_starts = find_run_starts(values - np.arange(len(values)))
    return values[run_starts], np.diff(run_starts, append=len(values))


def _iter_flag_runs(target: bool, flags: list[bool]) -> Iterator[tuple[int, int]]:
    start = 0
    for flag, run in groupby(flags):
        size = len(list(run))
        if flag == target:
            yield start, size
        start += size


def _concat_flags(flag_lists: Iterable[list[bool]]) -> np.ndarray:
    return np.frombuffer(bytearray().join(map(bytes, flag_lists)), bool)
