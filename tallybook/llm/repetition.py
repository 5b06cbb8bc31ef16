"""Quality rules based on repetition within a document."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, struct, when

from tallybook.frames import optimizer_barrier
from tallybook.llm.corpus import flatten_doc
from tallybook.llm.words import (
    WordIndex,
    sizes_to_offsets,
    update_rolling_hash,
    splitmix64,
    make_text_udf,
)

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of a text's word characters allowed for each metric (Rae et al., "Scaling Language Models", 2021).
COVERAGE_LIMITS = {
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *COVERAGE_LIMITS,
)

_TOP_NGRAM_SIZES = range(2, 5)
_MAX_NGRAM_SIZE = 10
_REPEAT_WINDOW = 8


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_dup_line_share: float = 0.30,
    max_symbols_per_word: float = 0.10,
    coverage_limits: Mapping[str, float] = COVERAGE_LIMITS,
) -> DataFrame:
    """Add ``METRIC_COLUMNS``, ``failed_rules`` (the rule names), ``base_failed`` and ``kept`` to ``docs``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
    words are in repeated 8-word windows. It is kept only if it passes the base rules and all other rules.

    Each row is evaluated independently and in full, so there is no shuffle and duplicate rows get the same result. A
    null or empty text has 0 for every metric and fails as too short. Other columns are passed through, unless an output
    column of the same name replaces them. Empty input gives empty output.
    """

    def compute_metrics(words: WordIndex) -> pa.Array:
        arrays = compute_repetition_metrics(words)
        return pa.StructArray.from_arrays(
            [arrays[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
        )

    metrics_udf = make_text_udf(
        compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    metrics_df = docs.select(
        struct("*").alias("doc"),
        optimizer_barrier(metrics_udf("text")).alias("measures"),
    )
    metrics: dict[str, Column] = {
        name: col("measures")[name] for name in METRIC_COLUMNS
    }
    base_rules = {
        "too_short": metrics["n_words"] < min_words,
        "repeated_windows": 100 * metrics["n_repeat_words"]
        > max_repeat_percent * metrics["n_words"],
    }
    rules = {
        **base_rules,
        "dup_lines": metrics["n_dup_lines"] > max_dup_line_share * metrics["n_lines"],
        "symbols": metrics["n_symbols"] > max_symbols_per_word * metrics["n_words"],
        **{
            name: metrics[name] > limit * metrics["word_chars"]
            for name, limit in coverage_limits.items()
        },
    }
    failed_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    base_failed = base_rules["too_short"] | base_rules["repeated_windows"]
    return flatten_doc(
        metrics_df,
        {
            **metrics,
            "failed_rules": failed_rules,
            "base_failed": base_failed,
            "kept": F.size(failed_rules) == 0,
        },
    )


def compute_repetition_metrics(words: WordIndex) -> dict[str, np.ndarray]:
    """Compute ``METRIC_COLUMNS`` for each text. Characters are code points in words; lines without words are ignored.

    - ``n_dup_lines``, ``dup_line_chars``: lines that duplicate an earlier line.
    - ``dup_Ngram_chars``, ``n_repeat_words``: coverage of repeated N-grams (8-grams), including the first occurrence.
    - ``top_Ngram_chars``: the highest character count of any one repeated N-gram, summed over its occurrences.
    """
    char_offsets = sizes_to_offsets(words.lengths)
    salts = splitmix64(np.arange(1, len(words.texts) + 1, dtype=np.uint64))

    def sum_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            words.text_of[word_indices], weights, len(words.texts)
        ).astype(np.int64)

    line_starts, line_ends, is_duplicate = _find_duplicate_lines(words, salts)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.first]),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_lines": sum_per_text(line_starts),
        "n_dup_lines": sum_per_text(line_starts[is_duplicate]),
        "dup_line_chars": sum_per_text(
            line_starts[is_duplicate],
            (char_offsets[line_ends] - char_offsets[line_starts])[is_duplicate],
        ),
    }
    for size, starts, occurrences in _find_repeated_ngrams(words, salts):
        ends = starts + size
        if size in _TOP_NGRAM_SIZES:
            top_chars = metrics[f"top_{size}gram_chars"] = np.zeros(
                len(words.texts), np.int64
            )
            np.maximum.at(
                top_chars,
                words.text_of[starts],
                occurrences * (char_offsets[ends] - char_offsets[starts]),
            )
            continue
        # Skip words already covered by the previous n-gram to avoid double counting overlaps.
        uncovered_starts = np.maximum(starts, np.append(0, ends)[:-1])
        metrics[f"dup_{size}gram_chars"] = sum_per_text(
            starts, char_offsets[ends] - char_offsets[uncovered_starts]
        )
        if size == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_per_text(starts, ends - uncovered_starts)
    return metrics


def _find_repeated_ngrams(
    words: WordIndex, salts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with the start indices and occurrence counts of the n-grams repeated within a text.

    An n-gram can only repeat if its prefix does, so each size extends only the repeated n-grams of the previous size.
    """
    starts = np.arange(len(words.starts))
    hashes = update_rolling_hash(salts[words.text_of], words.hashes)
    for size in range(2, _MAX_NGRAM_SIZE + 1):
        in_bounds = words.remaining[starts] >= size
        starts = starts[in_bounds]
        hashes = update_rolling_hash(hashes[in_bounds], words.hashes[starts + size - 1])
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        occurrences = counts[inverse]
        is_repeated = occurrences > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield size, starts, occurrences[is_repeated]


def _find_duplicate_lines(
    words: WordIndex, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's start and end word index, and whether it duplicates an earlier line of its text."""
    newlines = np.flatnonzero(words.bytes == 10)
    bounds = np.searchsorted(words.starts, newlines)
    non_blank = np.flatnonzero(np.diff(bounds))
    hashes = update_rolling_hash(
        salts[words.text_of[bounds[non_blank]]],
        words.hash_spans(newlines[non_blank] + 1, newlines[non_blank + 1]),
    )
    is_duplicate = np.ones(len(non_blank), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return bounds[non_blank], bounds[non_blank + 1], is_duplicate
