"""Vectorized word splitting and hashing for batches of texts, using NumPy arrays over their UTF-8 bytes.

Words are delimited by ASCII whitespace (space, and tab through carriage return). A null text has no words.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text per slice, sized so that arrays fit in the CPU cache and worker memory usage stays low.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN = 32


class WordIndex:
    """Start and end offsets of each word in ``buffer``, which holds ``texts`` joined and padded with newlines.

    Words are indexed across all texts: text ``t`` has the words from ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.texts: list[bytes] = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.buffer = b"\n".join([b"", *self.texts, b"\n" * 8])
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in self.texts])

        is_word_byte = (self.bytes != 32) & (self.bytes - np.uint8(9) > 4)
        self.starts, self.ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def lengths(self) -> np.ndarray:
        """Each word's length in code points."""
        continuation_offsets = np.flatnonzero(self.bytes & 0xC0 == 0x80)
        word_indices = np.searchsorted(self.starts, continuation_offsets, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each given span of the buffer."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        sizes = ends - starts
        hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining_bytes = sizes[pending] - offset
            chunks = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(span)
            for span in self.cut(starts[pending], ends[pending])
        ]
        return hashes + sizes.astype(np.uint64) * _HASH_MULTIPLIER

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each given span of the buffer."""
        return [
            self.buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def passages(
        self, first_words: np.ndarray, word_counts: np.ndarray | int
    ) -> list[bytes]:
        """Return the text of each given range of words."""
        return self.cut(
            self.starts[first_words], self.ends[first_words + word_counts - 1]
        )

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word. Valid only where at least ``n`` words remain."""
        hashes = self.hashes.copy()
        for offset in range(1, n):
            hashes[:-offset] = update_rolling_hash(
                hashes[:-offset], self.hashes[offset:]
            )
        return splitmix64(hashes)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the integer or boolean ``word_values`` for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.first])

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.array(
            [len(text) - len(text.translate(None, byte_set)) for text in self.texts],
            np.int64,
        )


def update_rolling_hash(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each polynomial rolling hash by one item."""
    return hashes * _HASH_MULTIPLIER + next_hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values where every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item (the prefix sums of ``sizes``), followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length arrays changes value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def coverage_mask(
    starts: np.ndarray, sizes: np.ndarray | int, length: int
) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + sizes, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return the bounds of consecutive slices of ``texts``, each about ``target_bytes``. No text is split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [*find_run_starts(byte_offsets // target_bytes).tolist(), len(texts)]
    return list(zip(boundaries, boundaries[1:]))


def make_text_udf(
    func: Callable[[WordIndex], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time and returns one value per text."""

    def measure_batch(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(texts) or [(0, 0)]
        return pa.concat_arrays(
            [func(WordIndex(texts[start:end])) for start, end in bounds]
        )

    return arrow_udf(measure_batch, return_type)
