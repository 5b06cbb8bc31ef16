"""Exact top-k search by inner product, with branch and bound over a columnar layout.

Candidates are stored in dimension-major order (as in BOND, de Vries et al., 2002), and scores are accumulated one
block of dimensions at a time. By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of
the two vectors' residual norms. A few top candidates are fully scored early to get a lower bound on each query's k-th
best score. Candidates that cannot reach that bound are pruned, and the rest are compacted into a list.
"""

from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
)

from tallybook.llm.words import concat_ranges
from tallybook.session import task_count

_DIMENSIONS_PER_BLOCK = 8
_QUERIES_PER_TILE = 32

# Interval, in blocks, at which the current top candidates are fully scored to tighten the pruning threshold.
_BLOCKS_PER_SEEDING = 2

# Once at most this fraction of a tile's pairs is unpruned, switch to scoring only those pairs.
_COMPACTION_THRESHOLD = 0.3

# Double-precision scores are exact while the product of the two norms is below the limit.
# The tolerance bounds the rounding error relative to that product.
_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-11


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` per component, as a double to avoid overflow. Null if any is null or non-finite."""

    def quantize_component(x: Column) -> Column:
        # Spark's floor returns a long, and a double too large for a long is already integral.
        scaled = x.cast("double") * scale
        return when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled).cast("double")
        ).otherwise(scaled)

    return when(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")),
        transform(vector, quantize_component),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    query_block: int = 2048,
    shard_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and a ``vector`` from ``quantize``; other columns are ignored. A query never matches
    its own id, and matches all other candidates if there are fewer than ``k``. Ties are broken by the smaller id. Rows
    with a null id or vector are dropped. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the
    lexicographically smallest vector. The result is empty if either input is empty. Vectors may be of any size, and
    scores are exact. The job fails only if a score in the result overflows a long.

    Each block of about ``query_block`` queries is cogrouped with each shard of about ``shard_size`` candidates, so
    nothing is broadcast. Rows are hash-partitioned by id, so duplicate vectors do not cause skew.
    """
    queries, candidates = (
        df.select(col("vec_id").cast("long"), "vector").dropna()
        for df in (queries, candidates)
    )
    num_blocks = 1 + queries.count() // query_block
    num_shards = 1 + candidates.count() // shard_size
    num_partitions = max(
        task_count(queries.sparkSession), num_blocks * num_shards // 16
    )

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, pmod(F.hash("vec_id"), lit(num_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        num_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in (query_table, candidate_table)
        )
        return search_top_k(
            *_to_matrix(query_table, num_dims),
            *_to_matrix(candidate_table, num_dims),
            k
        ).best

    matches_df = (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            replicate_and_group(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            search_group, "query_id long, vec_id long, score long, overflow int"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
    )
    overflow_error = raise_error(
        format_string(
            "the score of vectors %d and %d overflows a long", "query_id", "vec_id"
        )
    )
    score = (
        when(col("overflow") == 0, col("score"))
        .otherwise(overflow_error)
        .alias("score")
    )
    return (
        matches_df.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )


class SearchResult(NamedTuple):
    """Each query's ranked top candidates (``best``) and the number of scalar multiplications used (``products``).

    Scores outside the range of a long are clipped and flagged with an ``overflow`` of 1 or -1.
    """

    best: pa.Table
    products: int


def search_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> SearchResult:
    """Return the top ``k`` candidates per query. ``candidate_ids`` must be ascending and all components integral."""
    # Process the highest-magnitude dimensions first to minimize the residual norms and tighten the bounds.
    dim_order = np.argsort(
        -(queries.astype(float) ** 2).sum(axis=0)
        * (candidates.astype(float) ** 2).sum(axis=0)
    )
    columnar_candidates = _ColumnarVectors(candidates.T[dim_order])
    tile_results = [np.zeros((4, 0), np.int64)]
    num_products = 0
    for start in range(
        0, len(query_ids) if len(candidate_ids) else 0, _QUERIES_PER_TILE
    ):
        tile = slice(start, start + _QUERIES_PER_TILE)
        search = _BranchAndBoundSearch(
            _ColumnarVectors(queries[tile].T[dim_order]),
            columnar_candidates,
            query_ids[tile, None] != candidate_ids,
            k,
        )
        rows, columns, scores = search.survivors()
        if search.is_exact:
            scores = scores.astype(np.int64)
        else:
            scores = np.array(
                list(map(_exact_score, queries[tile][rows], candidates[columns])),
                object,
            )
        top_indices = _top_k_indices_per_row(rows, scores, k)
        clipped = np.clip(scores[top_indices], -(2**63), 2**63 - 1)
        matches = (
            query_ids[tile][rows[top_indices]],
            candidate_ids[columns[top_indices]],
            clipped,
            np.sign(scores[top_indices] - clipped),
        )
        tile_results.append(np.array(matches, np.int64))
        num_products += search.products
    query_id, vec_id, score, overflow = np.concatenate(tile_results, axis=1)
    result_columns = {
        "query_id": query_id,
        "vec_id": vec_id,
        "score": score,
        "overflow": overflow.astype(np.int32),
    }
    return SearchResult(pa.table(result_columns), num_products)


class _ColumnarVectors:
    """Vectors split into blocks of dimensions (one row per dimension), with their residual norms after each block."""

    def __init__(self, by_dimension: np.ndarray):
        split_points = range(
            _DIMENSIONS_PER_BLOCK, len(by_dimension), _DIMENSIONS_PER_BLOCK
        )
        self.blocks = np.split(by_dimension.astype(float), split_points)
        squared_norms = [(block**2).sum(axis=0) for block in self.blocks]
        self.norms, *self.remaining = np.sqrt(
            np.cumsum([np.zeros_like(squared_norms[0]), *squared_norms[::-1]], axis=0)[
                ::-1
            ]
        )


class _BranchAndBoundSearch:
    """Branch-and-bound search of a tile of queries (rows) against candidates (columns), masked by ``allowed``."""

    def __init__(
        self,
        queries: _ColumnarVectors,
        candidates: _ColumnarVectors,
        allowed: np.ndarray,
        k: int,
    ):
        self.asking = queries
        self.offered = candidates
        self.allowed = allowed
        self.k = k
        self.is_exact = (
            queries.norms.max() * candidates.norms.max() < _EXACT_DOUBLE_LIMIT
        )
        self.products = 0

    def survivors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, column and score (as a double) of the unpruned pairs, a superset of each row's top ``k``."""
        queries = self.asking
        candidates = self.offered
        steps = iter(range(len(self.asking.blocks)))
        partial_scores = np.where(self.allowed, 0.0, -np.inf)
        thresholds = np.full(len(self.allowed), -np.inf)
        error = _ROUNDING_TOLERANCE * np.outer(queries.norms, candidates.norms)
        for step in steps:
            partial_scores += queries.blocks[step].T @ candidates.blocks[step]
            self.products += partial_scores.size * len(queries.blocks[step])
            if (len(queries.blocks) - 1 - step) % _BLOCKS_PER_SEEDING == 0:
                thresholds = np.fmax(
                    thresholds, self._kth_of_leaders(partial_scores, error, step)
                )
            pruned = (
                partial_scores
                + np.outer(queries.remaining[step], candidates.remaining[step])
                + error
                < thresholds[:, None]
            )
            if np.count_nonzero(pruned) >= (1 - _COMPACTION_THRESHOLD) * pruned.size:
                break

        rows, columns = np.nonzero(self.allowed & ~pruned)
        partial_scores = partial_scores[rows, columns]
        for step in steps:
            partial_scores += self._products(step, rows, columns)
            residual_bound = (
                queries.remaining[step][rows] * candidates.remaining[step][columns]
                + error[rows, columns]
            )
            keep_mask = ~(partial_scores + residual_bound < thresholds[rows])
            rows = rows[keep_mask]
            columns = columns[keep_mask]
            partial_scores = partial_scores[keep_mask]
        return rows, columns, partial_scores

    def _kth_of_leaders(
        self, partial_scores: np.ndarray, error: np.ndarray, step: int
    ) -> np.ndarray | float:
        """Return a lower bound on each row's k-th best score by fully scoring its current top candidates."""
        count = min(2 * self.k, partial_scores.shape[1])
        if count < self.k:
            return -np.inf
        rows = np.repeat(np.arange(len(partial_scores)), count)
        columns = np.argpartition(partial_scores, -count, axis=1)[:, -count:].ravel()
        residual_scores = sum(
            self._products(later_step, rows, columns)
            for later_step in range(step + 1, len(self.asking.blocks))
        )
        lower_bounds = np.fmax(
            partial_scores[rows, columns] + residual_scores - error[rows, columns],
            -np.inf,
        )
        return np.sort(lower_bounds.reshape(-1, count), axis=1)[:, -self.k]

    def _products(self, step: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the inner products of the given pairs over one block of dimensions."""
        left = self.asking.blocks[step].take(rows, axis=1)
        right = self.offered.blocks[step].take(columns, axis=1)
        self.products += left.size
        return np.einsum("dp,dp->p", left, right)


def _exact_score(query: np.ndarray, vector: np.ndarray) -> int:
    return sum(map(mul, map(int, query.tolist()), map(int, vector.tolist())))


def _top_k_indices_per_row(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` highest scores, highest first. Ties keep their input order."""
    score_order = np.argsort(-scores, kind="stable")
    counts = np.bincount(rows)
    return score_order[np.argsort(rows[score_order], kind="stable")][
        concat_ranges(np.zeros_like(counts), counts) < k
    ]


def _to_matrix(table: pa.Table, num_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a zero-padded matrix with one vector per row."""
    vectors = table["vector"].combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((table.num_rows, num_dims), components.dtype)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    order = np.lexsort(matrix.T[::-1])
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    return ids, matrix[order[first_indices]]
