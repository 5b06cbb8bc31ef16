"""Compare query results on the sample tables with their cross-check SQL or a pure-Python reference."""

import math
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, cycle
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from tallybook.llm import queries
from tallybook.plans.cross_check import load_cross_check_sql
from tests.llm import test_near_dedup, test_repetition
from tests.llm.support import split_words
from tests.llm.test_packing import encode_reference_ids
from tests.llm.test_secret_scan import brute_force_scan
from tests.support import to_multiset


def load_documents_by_id(data_dir: str) -> dict[int, dict]:
    return {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def pair_with_documents(result_df, data_dir: str) -> list[tuple]:
    """Pair each result row with its source document, asserting one row per document."""
    docs = load_documents_by_id(data_dir)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return [(row, docs[row.doc_id]) for row in rows]


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.nearest_vectors, queries.line_dedup]
)
def test_query_matches_cross_check_sql(spark, larger_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{larger_dir}/{name}.parquet'"
        )
    expected = conn.execute(load_cross_check_sql(query))
    result_df = query(spark, larger_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_sequence_packing_covers_every_token_once_without_gaps(spark, sample_dir):
    ids_by_doc = {
        doc_id: [*encode_reference_ids(doc["text"]), 2]
        for doc_id, doc in load_documents_by_id(sample_dir).items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in queries.sequence_packing(spark, sample_dir).collect():
        chunk_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == crc32(struct.pack(f"<{chunk.length}I", *chunk_ids))
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        spans_by_doc[chunk.doc_id].append((chunk.start, chunk.length))
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    def sum_contiguous_spans(spans: list[tuple[int, int]]) -> int:
        starts, lengths = zip(*sorted(spans))
        *expected_starts, total = accumulate(lengths, initial=0)
        assert list(starts) == expected_starts
        return total

    assert all(
        sum_contiguous_spans(spans_by_doc[doc_id]) == len(ids)
        for doc_id, ids in ids_by_doc.items()
    )
    sequence_lengths = [
        sum_contiguous_spans(spans) for spans in spans_by_sequence.values()
    ]
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= 1.05 * sum(sequence_lengths) / 4096 + 1
    )


def test_secret_scan_matches_brute_force(spark, larger_dir):
    total_counts = Counter()
    for row, doc in pair_with_documents(
        queries.secret_scan(spark, larger_dir), larger_dir
    ):
        findings = brute_force_scan(doc["text"], assignment_group=0)
        spans, kind_counts = [":".join(map(str, span)) for span in findings], Counter(
            kind for kind, _, _ in findings
        )
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        total_counts += kind_counts
    assert total_counts


def test_repetition_metrics_match_brute_force(spark, sample_dir):
    for row, doc in pair_with_documents(
        queries.repetition_rules(spark, sample_dir), sample_dir
    ):
        expected = test_repetition.brute_force(doc["text"])
        assert all(row[name] == expected[name] for name in row.__fields__[1:6])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_near_duplicate_clusters_match_brute_force(spark, sample_dir):
    clusters = test_near_dedup.brute_force_clusters(
        [
            (doc_id, doc["text"])
            for doc_id, doc in load_documents_by_id(sample_dir).items()
        ]
    )
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


def test_source_mix_targets_match_iterative_water_filling(spark, larger_dir):
    rows = pair_with_documents(queries.source_mix(spark, larger_dir), larger_dir)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row, doc in rows:
        assert row.size == len(split_words(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        source_sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken

    weights, targets = dict(zip(sorted(source_sizes), cycle([5, 2, 1]))), {}
    while weights:
        budget_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for row, doc in rows:
        assert (row.source_size, row.target) == (
            source_sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.05)


def test_site_priors_match_leave_one_out_posteriors(spark, larger_dir):
    rows = pair_with_documents(queries.quality_scores(spark, larger_dir), larger_dir)
    scores_by_host = defaultdict(list)
    scores_by_path = defaultdict(list)
    for row, doc in rows:
        scores_by_host[doc["source"]].append(row.text_score)
        scores_by_path[doc["source"], doc["lang"]].append(row.text_score)

    def compute_posterior(
        scores: list[float],
        prior: float,
        prior_strength: float,
        excluded_score: float | None = None,
    ) -> float:
        return (sum(scores) - (excluded_score or 0) + prior_strength * prior) / (
            len(scores) - (excluded_score is not None) + prior_strength
        )

    def estimate_prior_strength(sites: list[tuple[list[float], float]]) -> float:
        excess_variance = sum(
            len(scores) * (sum(scores) / len(scores) - mean) ** 2 - mean * (1 - mean)
            for scores, mean in sites
        )
        scale = sum((len(scores) - 1) * mean * (1 - mean) for scores, mean in sites)
        return (
            min(max(scale / excess_variance - 1, 2), 10_000)
            if excess_variance > 0
            else 10_000
        )

    def logit(probability: float) -> float:
        return math.log(probability / (1 - probability))

    corpus_prior = (sum(row.text_score for row, _ in rows) + 1) / (len(rows) + 2)
    host_strength = estimate_prior_strength(
        [(scores, corpus_prior) for scores in scores_by_host.values()]
    )
    path_strength = estimate_prior_strength(
        [
            (
                scores,
                compute_posterior(scores_by_host[host], corpus_prior, host_strength),
            )
            for (host, _), scores in scores_by_path.items()
        ]
    )
    base_rate_logits = []
    for row, doc in rows:
        host_prior = compute_posterior(
            scores_by_host[doc["source"]], corpus_prior, host_strength, row.text_score
        )
        path_prior = compute_posterior(
            scores_by_path[doc["source"], doc["lang"]],
            host_prior,
            path_strength,
            row.text_score,
        )
        assert row.site_prior == pytest.approx(path_prior) and row.kept == (
            row.score >= 0.5
        )
        if 1e-6 < row.text_score < 1 - 1e-6:
            base_rate_logits.append(
                logit(row.text_score) + logit(path_prior) - logit(row.score)
            )
    # The site prior replaces the same base rate in every score, so the recovered logits must be equal.
    assert max(base_rate_logits) == pytest.approx(min(base_rate_logits))
