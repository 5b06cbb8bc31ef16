import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallybook import skew
from tallybook.llm import near_dedup
from tallybook.llm.components import find_connected_components
from tallybook.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallybook.llm.weighted_minhash import compute_weighted_minhash
from tests.llm.support import documents, replace_random_words, random_text, split_words
from tests.support import to_multiset, session_settings


def least_connected(nodes, edges):
    """Map each node to the smallest node ID in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(rows):
    """Cluster documents by computing the weighted Jaccard similarity of every pair."""
    shingles = {}
    for _, text in rows:
        words = split_words((text or "").lower())
        shingles[text or ""] = Counter(zip(*(words[offset:] for offset in range(5))))
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {
        shingle: 2 - math.log(max(count / 16, 1), len(shingles) / 16)
        for shingle, count in doc_freq.items()
    }
    vectors = {
        text: {s: (1 + math.log(n)) * idf[s] for s, n in counts.items()}
        for text, counts in shingles.items()
    }

    def is_near_duplicate(a, b):
        intersection = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b].keys()
        )
        return a == b or 0 < intersection >= 0.8 * (
            sum(vectors[a].values()) + sum(vectors[b].values()) - intersection
        )

    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(rows, 2)
        if is_near_duplicate(a or "", b or "")
    ]
    return least_connected([doc_id for doc_id, _ in rows], edges)


@pytest.mark.parametrize("rare_holders", [1, 16])
def test_clusters_match_brute_force(spark, monkeypatch, rare_holders):
    monkeypatch.setattr(near_dedup, "_RARE_HOLDERS", rare_holders)
    rng = random.Random(2)
    base_text = random_text(1, 300)
    chain_words = random_text(2, 700).split()
    boilerplate = random_text(3, 120)
    long_text = random_text(4, 20_000)
    texts = [
        replace_random_words(base_text, seed, rng.randrange(9)) for seed in range(70)
    ]
    # Each sliding window is similar only to its neighbours, so most edges do not involve an LSH bucket's centre.
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 17)]
    texts += [
        f"{boilerplate} {replace_random_words(random_text(seed // 2, 45), seed, seed % 2)}"
        for seed in range(100, 140)
    ]
    texts += [random_text(seed, 80) for seed in range(200, 230)] + [
        random_text(200, 80).upper(),
        long_text,
        replace_random_words(long_text, 9, 50),
    ]
    texts += [
        "so short",
        "so short",
        "so  short",
        None,
        "",
        "la " * 50,
        "la " * 51,
        *[random_text(5, 30)] * 250,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    expected = brute_force_clusters(rows)
    assert 60 < len(set(expected.values())) < 120
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows, clashing=True))
    ) == to_multiset(expected.items())


@pytest.mark.parametrize("rare_holders", [1, 16])
def test_finds_pairs_dissimilar_to_bucket_centre(spark, monkeypatch, rare_holders):
    boilerplate = random_text(1, 250)
    rows = [
        (
            seed,
            f"{boilerplate} {replace_random_words(random_text(seed // 2, 60), seed, 1)}",
        )
        for seed in range(10, 110)
    ]
    original_similarities = near_dedup._similarities
    comparison_counts = []

    def spy_similarities(pairs, vectors):
        similarities_df = original_similarities(pairs, vectors)
        comparison_counts.append(similarities_df.count())
        return similarities_df

    monkeypatch.setattr(near_dedup, "_similarities", spy_similarities)
    monkeypatch.setattr(near_dedup, "_RARE_HOLDERS", rare_holders)
    # With one MinHash sample per band, the shared boilerplate alone puts most documents in the same buckets.
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), NearDedupConfig(bands=4, rows_per_band=1)
    )
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, doc_id - doc_id % 2) for doc_id, _ in rows
    )
    assert comparison_counts[1] > 0 and sum(comparison_counts) < 5 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    # The first pair shares 80 of 100 shingles; the second shares 79 of 100.
    rows = [
        (1, random_text(1, 104)),
        (2, random_text(1, 84)),
        (3, random_text(2, 104)),
        (4, random_text(2, 83)),
    ]
    assert to_multiset(cluster_near_duplicates(documents(spark, rows))) == to_multiset(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_keeps_one_row_per_cluster_and_preserves_input_columns(spark):
    text = random_text(1, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, ""),
        (5, "alone"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "doc")) == to_multiset(
        (doc_id, "own") for doc_id in (3, None, 8, 5)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [6, 300, 1500])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    keys = np.arange(size, dtype=np.uint64)
    weights = rng.uniform(0.2, 9, (2, size))
    signatures = compute_weighted_minhash(
        np.tile(keys, 2), weights.ravel(), np.array([size, size]), 4000, seed=1
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )


def test_connected_components_handle_path_and_hub_without_join_skew(spark, monkeypatch):
    original_join = skew.join_on_keys
    original_broadcast = broadcast
    broadcast_dfs = []
    max_key_counts = []

    def spy_join(left, right, keys, how):
        if right not in broadcast_dfs:
            max_key_counts.append(
                (*keys, left.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0)
            )
        return original_join(left, right, keys, how)

    monkeypatch.setattr(skew, "join_on_keys", spy_join)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_dfs.append(original_broadcast(df)) or broadcast_dfs[-1],
    )
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(100, 400)),
        (77, 77),
    ]
    expected = least_connected({node for edge in edges for node in edge}, edges)
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        roots_df = find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    assert {key for key, _ in max_key_counts} == {"node", "root"} and max(
        size for _, size in max_key_counts
    ) < 50
    assert to_multiset(roots_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
