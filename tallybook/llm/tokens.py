"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallybook.llm.shipping import CachedBroadcast
from tallybook.llm.words import (
    WordIndex,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Per-worker cache limits: 2**_SLOT_BITS words and _MAX_REMEMBERED_IDS token ids, about 100 MB in total.
_SLOT_BITS = 22
_MAX_REMEMBERED_IDS = 1 << 23

# A fast path is enabled only if it produces the correct ids for this text and the tokenizer's added tokens.
_PROBE_TEXT = (
    " It's  a\ttest,\n\nOf 12 Plain words.\r\nÜber\x0bwörter, unheardofness.\x0c"
)


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Ids are then cached per
    word and only cache misses are tokenized, which is several times faster. If it is also case-insensitive and splits
    on punctuation, "Word," is cached as "word" and ",", and purely alphabetic words are passed directly to the
    tokenizer's model. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets that delimit each text."""
        if self._memory is None:
            ids, counts = _flatten_ids(self._tokenize(words.texts))
            return ids, sizes_to_offsets(counts)
        words = _normalize_words(words) if self._may_simplify else words
        offsets, counts = self._memory.find(words.hashes)
        misses = np.flatnonzero(offsets < 0)
        hashes, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        tokenize = self._tokenize_words if self._may_simplify else self._tokenize
        new_ids, new_counts = _flatten_ids(
            tokenize(words.passages(misses[first_indices], 1))
        )
        offsets[misses], counts[misses] = (
            self._memory.add(hashes, new_ids, new_counts)[inverse],
            new_counts[inverse],
        )
        return (
            self._memory.ids[concat_ranges(offsets, counts)],
            sizes_to_offsets(counts)[words.first],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _probe(self) -> bytes:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return " ".join(
            [_PROBE_TEXT, *(f"{token.content}." for token in added_tokens)]
        ).encode()

    @cached_property
    def _memory(self) -> "_WordMemory | None":
        return (
            _WordMemory()
            if self._fits_probe(self._tokenize(self._probe.split()))
            else None
        )

    @cached_property
    def _may_simplify(self) -> bool:
        return self._fits_probe(
            self._tokenize_words(
                _normalize_words(WordIndex(pa.array([self._probe]))).buffer.split()
            )
        )

    def _fits_probe(self, ids_by_word: list[list[int]]) -> bool:
        return (
            list(chain.from_iterable(ids_by_word)) == self._tokenize([self._probe])[0]
        )

    def _tokenize(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _tokenize_words(self, words: list[bytes]) -> list[list[int]]:
        alpha_mask = [word.isalpha() and word.islower() for word in words]
        fallback_ids = iter(
            self._tokenize(
                [word for word, is_alpha in zip(words, alpha_mask) if not is_alpha]
            )
        )
        model_tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in model_tokenize(word.decode())]
                if is_alpha
                else next(fallback_ids)
            )
            for word, is_alpha in zip(words, alpha_mask)
        ]


def _normalize_words(words: WordIndex) -> WordIndex:
    """Lowercase each word's leading ASCII capital and insert a space before a trailing period or comma.

    Both changes apply only next to an ASCII letter, so accents and other punctuation are unaffected.
    """
    text = words.bytes.copy()

    def is_ascii_letter(positions: np.ndarray) -> np.ndarray:
        return (text[positions] | 0x20) - np.uint8(ord("a")) < 26

    text[
        words.starts[is_ascii_letter(words.starts) & is_ascii_letter(words.starts + 1)]
    ] |= 0x20
    last = words.ends - 1
    punct_positions = last[
        ((text[last] == ord(".")) | (text[last] == ord(",")))
        & is_ascii_letter(last - 1)
    ]
    offsets = words.text_starts + np.searchsorted(punct_positions, words.text_starts)
    return WordIndex(
        to_binary_array(np.insert(text, punct_positions, ord(" ")), offsets)
    )


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
        map(len, ids), np.int32
    )


class _WordMemory:
    """A direct-mapped cache from a word's hash to the offset and count of its token ids in ``ids``."""

    def __init__(self):
        self._hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._counts = np.zeros(1 << _SLOT_BITS, np.int32)
        self.ids = np.zeros(_MAX_REMEMBERED_IDS, "<u4")
        self._used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset (-1 on a cache miss) and token count. Offsets are valid until the next call."""
        if self._used >= _MAX_REMEMBERED_IDS:
            self._hashes[:], self._used = 0, 0
        slots = self._slots(hashes)
        return (
            np.where(self._hashes[slots] == hashes, self._places[slots], -1),
            self._counts[slots],
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache the token ids of the given words and return their offsets."""
        offsets = self._used + sizes_to_offsets(counts)[:-1]
        end = self._used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self._used], ids])
        self.ids[self._used : end], self._used = ids, end
        slots, first_indices = np.unique(self._slots(hashes), return_index=True)
        self._hashes[slots] = hashes[first_indices]
        self._places[slots], self._counts[slots] = (
            offsets[first_indices],
            counts[first_indices],
        )
        return offsets

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | os.PathLike | None = None
) -> CachedBroadcast[TextEncoder]:
    """Broadcast an encoder so tasks do not need the vocabulary file, which is read from ``$TOKENIZER_DIR`` by default.

    The broadcast encoder and its word cache persist for the lifetime of each worker process.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return CachedBroadcast(spark, TextEncoder(path.read_text(encoding="utf-8")))
