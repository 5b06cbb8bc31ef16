"""A document quality classifier that combines text features with a per-site prior.

Each text is scored by a logistic regression on its text features and by any marker words it contains. Both models are
trained on labelled documents. The scores of the whole corpus are aggregated by host and by path to give each site a
beta-binomial posterior: a path shrinks towards its host, and a host towards the corpus, with prior strengths estimated
from the variance between sites (empirical Bayes). That posterior is then the prior for each document on the site. It
decides borderline texts without overturning confident predictions.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
)

from tallybook.llm.corpus import (
    ROW_KEYS,
    join_row_results,
    row_key_columns,
    flatten_doc,
)
from tallybook.llm.marker_words import MarkerWordModel, fit_marker_words
from tallybook.llm.repetition import compute_repetition_metrics
from tallybook.llm.words import WordIndex, to_list_array, make_text_udf
from tallybook.skew import look_up
from tallybook.storage.scratch import materialize, materialize_result

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]\\^~=+@_",
)
_REPETITION_FEATURES = (
    "dup_line_chars",
    "top_2gram_chars",
    "dup_5gram_chars",
    "dup_10gram_chars",
)
_FEATURE_COUNT = len(_BYTE_CLASSES) + len(_REPETITION_FEATURES) + 5

# Bounds on a site prior's strength (a pseudo-count of documents) and on its probability.
_STRENGTH_RANGE = (2.0, 10_000.0)
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class TextModel:
    """A logistic regression on ``extract_text_features``, with the base rate of good documents in its training set."""

    coefficients: tuple[float, ...]
    intercept: float
    base_rate: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> "TextModel":
        """Fit by Newton's method. With no labels the model predicts 0.5; with a single class it favours that class."""
        n_samples = max(len(labels), 1)
        mean = features.sum(axis=0) / n_samples
        std = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_samples) + 1e-6
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(100):
            predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
            hessian = (
                design.T * (predicted * (1 - predicted))
            ) @ design + ridge * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (labels - predicted) - ridge * weights
            )
            weights += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        coefficients = weights[:-1] / std
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        return cls(
            tuple(coefficients.tolist()),
            float(weights[-1] - coefficients @ mean),
            float(base_rate),
        )

    def log_odds(self, features: Column) -> Column:
        return sum(
            (features[i] * coef for i, coef in enumerate(self.coefficients)),
            lit(self.intercept),
        )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path directory, or nulls for an invalid URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(F.lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
    veto: str | None = None,
) -> DataFrame:
    """Estimate the probability that each row is good from its text, its site and both, and flag the rows to keep.

    Returns ``ROW_KEYS``, ``text_score``, ``site_prior``, ``score`` and ``kept``. ``labels`` has a ``doc_id`` and a
    ``quality`` of 0 or 1. The text model is trained on a deterministic sample of up to ``max_training_rows`` labelled
    documents; site statistics cover every document. For crawled pages, get ``host`` and ``path`` from
    ``parse_host_and_path``.

    ``veto`` names another column of ``labels``, such as ``toxic``, that is 1 for documents to reject regardless of
    writing quality. Their marker words are learnt with the same sample size limit, and lower all three scores.

    Texts are not truncated. A text that is null or has no words scores 0. A null host or path is treated as a separate
    site. Null labels are ignored, and multiple labels for one id are averaged. Duplicate rows each count towards their
    site and get the same scores. The threshold is inclusive. Other columns are ignored. Empty input gives empty output,
    and without any labels every text that has words is kept.
    """
    markers = (
        fit_marker_words(docs, labels, veto, max_training_rows)
        if veto
        else MarkerWordModel()
    )
    featurize = make_text_udf(
        partial(_featurize_texts, markers),
        "n_words long, features array<float>, log_clear double",
    )
    site_cols = [F.col(col) if isinstance(col, str) else col for col in (host, path)]

    def compute_scores() -> DataFrame:
        features_df = materialize(
            docs.select(
                *row_key_columns(*site_cols),
                site_cols[0].alias("host"),
                site_cols[1].alias("path"),
                featurize("text").alias("text"),
            )
        )
        model = _fit_text_model(
            features_df.filter(F.col("text.n_words") > 0), labels, max_training_rows
        )
        joint_log_odds = _joint_log_odds(
            model.log_odds(F.col("text.features")), F.col("text.log_clear")
        )
        log_odds = when(F.col("text.n_words") > 0, joint_log_odds).otherwise(
            float("-inf")
        )
        scored_df = features_df.select(
            *ROW_KEYS, "host", "path", log_odds.alias("log_odds")
        )
        scored_df = _with_site_prior(
            scored_df.withColumn("text_score", _sigmoid(F.col("log_odds")))
        )
        base_rate = lit(model.base_rate * (1 - markers.rate))
        score = _sigmoid(
            F.col("log_odds") - _logit(base_rate) + _logit(F.col("site_prior"))
        )
        return scored_df.select(
            *ROW_KEYS,
            "text_score",
            "site_prior",
            score.alias("score"),
            (score >= threshold).alias("kept"),
        )

    return materialize_result(compute_scores)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    **kwargs,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` keeps, with all their columns."""
    rejected_df = (
        score_quality(docs, labels, host, path, **kwargs)
        .filter(~F.col("kept"))
        .select(*ROW_KEYS, "kept")
    )
    return flatten_doc(
        join_row_results(docs, rejected_df.distinct(), host, path).filter(
            F.col("kept").isNull()
        )
    )


def extract_text_features(words: WordIndex) -> np.ndarray:
    """Return one feature row per text: length, character class and repetition ratios, and word statistics."""
    metrics = compute_repetition_metrics(words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(metrics["word_chars"], 1)
    ratios = [
        *(words.count_bytes(byte_class) / n_chars for byte_class in _BYTE_CLASSES),
        *(metrics[name] / n_chars for name in _REPETITION_FEATURES),
        metrics["n_lines"] / n_words,
        words.per_text(words.lengths <= 3) / n_words,
        1 / n_words,
    ]
    return np.column_stack(
        [np.sqrt(np.minimum(ratios, 1)).T, np.log(n_words), np.log(n_chars / n_words)]
    )


def _featurize_texts(markers: MarkerWordModel, words: WordIndex) -> pa.Array:
    features = to_list_array(extract_text_features(words).astype(np.float32))
    arrays = [words.counts, features, markers.log_chance_clear(words)]
    return pa.StructArray.from_arrays(arrays, ["n_words", "features", "log_clear"])


def _fit_text_model(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> TextModel:
    mean_labels_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_df = (
        features_df.join(mean_labels_df, "doc_id")
        .orderBy(xxhash64(*ROW_KEYS))
        .limit(max_rows)
    )
    table = sample_df.select("text.features", "label").toArrow()
    features = np.array(table["features"].to_pylist()).reshape(-1, _FEATURE_COUNT)
    return TextModel.fit(features, table["label"].to_numpy())


def _with_site_prior(df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior of each row's path, so that a text's own score is excluded from its prior."""
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").alias("path_n"), F.sum("text_score").alias("path_sum")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
        )
    )
    corpus_count, corpus_sum = host_stats.agg(
        F.sum("host_n"), F.sum("host_sum")
    ).first()
    corpus_mean = lit(((corpus_sum or 0) + 1) / ((corpus_count or 0) + 2))
    site_stats = materialize(look_up(path_stats, host_stats, ["host"]))

    def posterior_mean(
        level: str, prior: Column, strength: float, held_out: Column | None = None
    ) -> Column:
        total = F.col(f"{level}_sum")
        count = F.col(f"{level}_n")
        total, count = (
            (total, count) if held_out is None else (total - held_out, count - 1)
        )
        return (total + strength * prior) / (count + strength)

    host_strength = _estimate_prior_strength(host_stats, "host", corpus_mean)
    path_strength = _estimate_prior_strength(
        site_stats, "path", posterior_mean("host", corpus_mean, host_strength)
    )
    text_score = F.col("text_score")
    prior = posterior_mean(
        "path",
        posterior_mean("host", corpus_mean, host_strength, text_score),
        path_strength,
        text_score,
    )
    clipped_prior = least(greatest(prior, lit(_PRIOR_RANGE[0])), lit(_PRIOR_RANGE[1]))
    return look_up(df, site_stats, ["host", "path"]).withColumn(
        "site_prior", clipped_prior
    )


def _estimate_prior_strength(
    site_stats: DataFrame, level: str, parent_mean: Column
) -> float:
    """Estimate the prior strength, in documents, from the overdispersion of site means around the parent mean."""
    count = F.col(f"{level}_n")
    variance = parent_mean * (1 - parent_mean)
    excess_variance, scale = site_stats.agg(
        F.sum(count * (F.col(f"{level}_sum") / count - parent_mean) ** 2 - variance),
        F.sum((count - 1) * variance),
    ).first()
    lower, upper = _STRENGTH_RANGE
    return (
        min(max(scale / excess_variance - 1, lower), upper)
        if scale and excess_variance > 0
        else upper
    )


def _joint_log_odds(log_odds: Column, log_prob: Column) -> Column:
    """Return the joint log odds of two independent events, given one's log odds and the other's log probability."""
    return when(
        log_prob < 0, log_prob - log(exp(-log_odds) - expm1(log_prob))
    ).otherwise(log_odds)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(prob: Column) -> Column:
    return log(prob / (1 - prob))
