import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallybook.llm.top_k import quantize, search_top_k, top_inner_products
from tests.support import to_multiset


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread, width", [(2, 5), (40, 70), (2**27, 40)])
def test_pruned_search_is_exact_with_ties_and_large_scores(spread, width):
    rng = np.random.default_rng(width)
    vectors = (
        rng.integers(-spread, spread, (1500, width)) * 0.93 ** np.arange(width)
    ).astype(np.int64)
    vectors[::3] = vectors[0]
    ids = np.arange(1500) * 2
    actual = search_top_k(ids[:140], vectors[:140], ids, vectors, 7).best.drop_columns(
        "overflow"
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, candidate_id, score)
        for query_id, _, candidate_id, score in brute_force_top_k(rows[:140], rows, 7)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected


def test_returns_global_top_k_across_blocks_and_shards(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        (vec_id, rng.normal(0, 0.2, 20).round(2).tolist()) for vec_id in range(-20, 200)
    ]
    valid_rows += [
        (300, valid_rows[0][1]),
        (320, []),
        (340, [0.5]),
        (1080, [4e7, -1e12]),
        (1100, [0.25] * 20 + [1e30]),
    ]
    invalid_rows = [
        (1000, None),
        (1020, [None, 1.0]),
        (1040, [float("nan")]),
        (1060, [float("-inf")]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, valid_rows[0], (340, [0.9])],
        "vec_id long, embedding array<double>",
    )
    vectors_df = embeddings_df.selectExpr(
        "*", "0 AS block", "0 AS shard", "0 AS score"
    ).withColumn("vector", quantize("embedding"))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        k=5,
        query_block=6,
        shard_size=50,
    )
    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(
            [row for row in quantized_rows if row[0] % 20 == 0], quantized_rows, 5
        )
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = spark.range(count).selectExpr(
        "id AS vec_id", "array(id, 1L) AS vector"
    )
    rows = [(vec_id, [vec_id, 1]) for vec_id in range(count)]
    assert to_multiset(
        top_inner_products(vectors_df, vectors_df, shard_size=1)
    ) == to_multiset(brute_force_top_k(rows, rows, 20))


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    def collect_top_k(k: int, *embeddings: list[float]):
        embeddings_df = spark.createDataFrame(
            enumerate(embeddings), "vec_id long, embedding array<float>"
        )
        vectors_df = embeddings_df.withColumn("vector", quantize("embedding"))
        return sorted(
            top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k)
            .drop("query_id")
            .collect()
        )

    assert collect_top_k(2, [1.0, 0.0], [4e7, 0.0], [0.5, 0.5], [-1e30, 0.0]) == [
        (1, 1, 163_840_000_000),
        (2, 2, 2048),
    ]
    assert collect_top_k(1, [1.0, 1.0, 1.0], [1e30, 1.0, -1e30], [0.0, 0.5, 0.0]) == [
        (1, 1, 4096)
    ]
    with pytest.raises(Exception, match="vectors 0 and 1 overflows"):
        collect_top_k(1, [1.0], [1e30], [2.0])


def test_pruning_skips_products_especially_when_few_dimensions_dominate():
    def get_computed_fraction(vectors: np.ndarray, k: int) -> float:
        ids = np.arange(len(vectors))
        return search_top_k(ids[::20], vectors[::20], ids, vectors, k).products / (
            len(ids[::20]) * vectors.size
        )

    table = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    )
    embeddings = np.array(table["embedding"].to_pylist())
    assert get_computed_fraction(np.floor(64 * embeddings), 20) < 0.95
    anisotropic_vectors = np.random.default_rng(0).normal(
        0, 64, (8000, 64)
    ) * 0.9 ** np.arange(64)
    assert get_computed_fraction(np.floor(anisotropic_vectors), 20) < 0.35
