"""Learn marker words that predict a label, such as abuse, from a bounded sample of labelled documents.

A few such words in otherwise good prose do not affect its structural features, so the classifier needs them as a
separate signal. There is no built-in word list, so the approach is language-agnostic.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    log,
    size,
    xxhash64,
)

from tallybook.llm.words import WordIndex, make_text_udf
from tallybook.storage.scratch import materialize, scratch_scope

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)

# Minimum fraction of documents with a marker that are positive, and maximum fraction of negatives that contain it.
_MIN_PRECISION = 0.8
_MAX_FALSE_POSITIVE_RATE = 0.002

# Each positive text contributes only its top words. Otherwise every rare word in a much-duplicated text would qualify.
_MARKERS_PER_TEXT = 3


@dataclass(frozen=True)
class MarkerWordModel:
    """Marker word hashes in ascending order, the label probability given each marker, and the label's base rate."""

    hashes: tuple[int, ...] = ()
    chances: tuple[float, ...] = ()
    rate: float = 0.0

    def log_chance_clear(self, words: WordIndex) -> np.ndarray:
        """Return the log probability that each text is negative, using a noisy-OR over its distinct markers."""
        if not self.hashes:
            return np.zeros(len(words.texts))
        normalized = _normalize_words(words)
        marker_hashes = np.array(self.hashes, np.int64)
        word_hashes = normalized.hashes.view(np.int64)
        positions = np.searchsorted(marker_hashes, word_hashes) % len(marker_hashes)
        is_marker = marker_hashes[positions] == word_hashes
        text_indices, marker_indices = np.divmod(
            np.unique(
                normalized.text_of[is_marker] * len(marker_hashes)
                + positions[is_marker]
            ),
            len(marker_hashes),
        )
        return np.bincount(
            text_indices,
            np.log1p(-np.array(self.chances))[marker_indices],
            len(words.texts),
        ).astype(np.float64)


def fit_marker_words(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> MarkerWordModel:
    """Fit marker words for the binary ``label_col`` on a deterministic sample of up to ``max_rows`` labelled ids.

    Words are compared after lowercasing A-Z and replacing ASCII punctuation with whitespace. A word qualifies only if
    its association with the label is significant after correcting for the sample's vocabulary size, so a small sample
    yields few markers rather than spurious ones. Null labels and ids are ignored, and an id with several labels uses
    the maximum. If the sample contains only one class, the model has no markers.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sample = valid_labels.groupBy("doc_id").agg((F.max("label") > 0).alias("marked"))
    sample = sample.orderBy(xxhash64("doc_id")).limit(max_rows)
    distinct_words = array_distinct(
        make_text_udf(_word_hash_lists, "array<long>")("text")
    )

    with scratch_scope():
        texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        texts = materialize(
            texts.select("doc_id", "marked", distinct_words.alias("words"))
        )
        totals = texts.groupBy("marked").agg(
            count("*").alias("texts"), F.sum(size("words")).alias("words")
        )
        totals_by_class = {row.marked: row for row in totals.collect() if row.words}
        if len(totals_by_class) < 2:
            return MarkerWordModel()
        positive = totals_by_class[True]
        negative = totals_by_class[False]
        doc_words = texts.select("doc_id", "marked", explode("words").alias("word"))
        candidates = _select_marker_words(
            doc_words,
            positive.words / (positive.words + negative.words),
            negative.texts,
        )
        evidence_rank = dense_rank().over(
            Window.partitionBy("doc_id").orderBy(desc("evidence"), "word")
        )
        ranked = (
            doc_words.filter("marked")
            .join(candidates, "word")
            .withColumn("place", evidence_rank)
        )
        markers = sorted(
            ranked.filter(col("place") <= _MARKERS_PER_TEXT)
            .select("word", "chance")
            .distinct()
            .collect()
        )
    if not markers:
        return MarkerWordModel()
    return MarkerWordModel(
        *zip(*markers), positive.texts / (positive.texts + negative.texts)
    )


def _select_marker_words(
    doc_words: DataFrame, prior: float, num_negatives: int
) -> DataFrame:
    """Return each qualifying ``word`` with its label probability (``chance``) and log-likelihood ratio (``evidence``)."""
    hits, misses = col("hits"), col("misses")
    counts = materialize(
        doc_words.groupBy("word").agg(
            count_if("marked").alias("hits"), count_if(~col("marked")).alias("misses")
        )
    )
    probability = (hits + prior) / (hits + misses + 1)
    log_likelihood_ratio = hits * log(probability / prior) + misses * log(
        (1 - probability) / (1 - prior)
    )
    is_precise = (probability >= _MIN_PRECISION) & (
        misses <= _MAX_FALSE_POSITIVE_RATE * num_negatives
    )
    return counts.filter(
        is_precise & (log_likelihood_ratio >= math.log(counts.count() + 1))
    ).select(
        "word", probability.alias("chance"), log_likelihood_ratio.alias("evidence")
    )


def _word_hash_lists(words: WordIndex) -> pa.Array:
    normalized = _normalize_words(words)
    return pa.ListArray.from_arrays(normalized.first, normalized.hashes.view(np.int64))


def _normalize_words(words: WordIndex) -> WordIndex:
    return WordIndex(
        pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in words.texts],
            pa.large_binary(),
        )
    )
