"""Find near-duplicate documents by weighted MinHash over TF-IDF word shingles.

A shingle's weight is ``(1 + ln tf) * (1 + ln(N / df) / ln(N / 16))``, where ``df`` is counted over all ``N`` distinct
texts and floored at 16. Boilerplate therefore gets half the weight of a text's unique content, while shingles shared by
only a few duplicates keep their full weight. The IDF factor stays between 1 and 2 at any corpus size: if it were
unbounded, the shingles of a very large duplicate cluster would be negligible compared with each duplicate's few edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    md5,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallybook.llm.blocks import Grid, KeyCounts, unpack_responses
from tallybook.llm.components import find_connected_components
from tallybook.llm.corpus import text_or_empty, flatten_doc
from tallybook.llm.weighted_minhash import (
    compute_band_keys,
    compute_weighted_minhash,
    overlap,
)
from tallybook.llm.words import (
    WordIndex,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    find_run_starts,
)
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize, materialize_result

# Deduplicate up to this many of the most frequent texts before the shuffle to avoid skewed blocks.
_MAX_BROADCAST_DUPLICATES = 50_000
_MANY_DUPLICATES_THRESHOLD = 8

# Approximate relative spread of weights within a cell. Large buckets are also salted into parts of _PART_SIZE members.
_CELL_WIDTH = 0.03
_PART_SIZE = 2000

# A shingle is rare if it appears in at most this many distinct texts.
_RARE_HOLDERS = 16

# Shingles that appear in more than this many distinct texts are down-weighted.
_MAX_RARE_DOC_FREQUENCY = 16

# Number of 64-bit words in each text's parity bitmap.
_PARITY_WORDS = 16

# Weights are single-precision, so a pair exactly at the threshold can score this much below it.
_ROUNDING_TOLERANCE = 1e-6

_VECTOR_SCHEMA = (
    "doc_id long, total double, shared double, keys binary, weights binary, bands array<long>, "
    "rare array<long>, distinctive boolean, parity array<long>, lightest float"
)
_VECTOR_COLUMNS = ("total", "keys", "weights")
_OUTLIER_COLUMNS = (
    "doc_id",
    "class_id",
    "total",
    "shared",
    "inside",
    "outside",
    "parity",
    "lightest",
)


@dataclass(frozen=True)
class NearDedupConfig:
    """MinHash LSH settings. With the defaults, a pair at the threshold shares a band with probability 0.9999."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows_per_band: int = 5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of near-duplicates.

    Two texts are linked if they are identical, or if they share an LSH band and their case-insensitive weighted
    Jaccard similarity meets the threshold. Bucket sizes are not capped, and no such pair is missed: each is verified
    unless it is already known to be connected or is pruned by an exact bound.

    Texts are not truncated. A text shorter than one shingle matches only exact duplicates, and null is treated as
    empty. Rows with the same id are treated as one document. Rows with a null id are not clustered and get a null
    ``class_id``. Other columns are ignored. Empty input produces empty output.
    """
    hashed_docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    hashed_docs = hashed_docs.withColumn("digest", unhex(md5("text")))

    def assign_clusters() -> DataFrame:
        doc_digests = materialize(
            hashed_docs.select("doc_id", "digest", octet_length("text").alias("size"))
        )
        docs_with_id = doc_digests.filter(col("doc_id").isNotNull())
        text_stats = materialize(
            docs_with_id.groupBy("digest").agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.max("size").alias("size"),
            )
        )
        vectors = materialize(
            _build_shingle_vectors(
                hashed_docs.filter(col("doc_id").isNotNull()), text_stats, settings
            )
        )
        duplicated_texts = text_stats.filter(col("copies") > 1).select(
            "digest", "first_id"
        )
        is_hot = is_hot_key(
            text_stats.filter(col("copies") > 1), ["digest"], weight="copies"
        )
        duplicate_edges = look_up(
            docs_with_id, duplicated_texts, ["digest"], busy=is_hot
        ).select("doc_id", "first_id")
        roots = _cluster_similar_documents(
            vectors, duplicate_edges, settings.threshold - _ROUNDING_TOLERANCE
        )
        return _with_class_id(doc_digests.select("doc_id"), roots)

    return materialize_result(assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id in each cluster found by ``cluster_near_duplicates``.

    All columns are preserved. Rows with the same id and text are reduced to one. Rows with a null id are always kept.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, settings)
        .filter(col("doc_id") != col("class_id"))
        .select("doc_id")
    )
    nested_docs = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("doc"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy(lit(0))
    )
    canonical_docs = nested_docs.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = canonical_docs.withColumn("repeat", row_number).filter(
        col("repeat") == 1
    )
    return flatten_doc(
        deduplicated.select("doc").unionByName(
            nested_docs.filter(col("doc_id").isNull()).select("doc")
        )
    )


class _Shingles:
    """The distinct shingles of each distinct text in a block, sorted by text and then by key."""

    def __init__(self, block: pa.Table, grid: Grid, size: int):
        block = block.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
        block = block.take(
            find_run_starts(block["digest"].to_numpy(zero_copy_only=False))
        )
        words = WordIndex(pc.utf8_lower(block["text"]))
        starts = np.flatnonzero(words.remaining >= size)
        self.ids = block["doc_id"].to_numpy()
        self.keys, key_indices = np.unique(
            grid.keys(words.gram_hashes(size)[starts]), return_inverse=True
        )
        pairs, self.frequencies = np.unique(
            words.text_of[starts] << 32 | key_indices, return_counts=True
        )
        self.owners = pairs >> 32
        self.which = pairs & 0xFFFFFFFF

    def tally(self) -> KeyCounts:
        return KeyCounts(self.keys, np.bincount(self.which, minlength=len(self.keys)))

    def vectors(
        self, shared: KeyCounts, corpus_size: int, settings: NearDedupConfig
    ) -> pa.Table:
        """Compute LSH bands and TF-IDF weights for texts that could meet the threshold with another text."""
        doc_frequencies = np.ones(len(self.keys))
        found, shared_indices = shared.locate(self.keys)
        doc_frequencies[found] = np.minimum(shared.holders[shared_indices], corpus_size)
        idf = 2 - np.log(
            np.maximum(doc_frequencies / _MAX_RARE_DOC_FREQUENCY, 1)
        ) / np.log(max(corpus_size / _MAX_RARE_DOC_FREQUENCY, 2))
        weights = ((1 + np.log(self.frequencies)) * idf[self.which]).astype(np.float32)
        texts = _WeightedTexts(
            self.ids,
            self.owners,
            self.keys[self.which],
            weights,
            doc_frequencies[self.which],
        )

        # A shingle unique to one text adds to the union of each of its pairs, but never to the intersection.
        shared_weight = texts.weight_of(texts.holders > 1)
        is_candidate = (shared_weight > 0) & (
            shared_weight
            >= (settings.threshold - _ROUNDING_TOLERANCE) * texts.weight_of()
        )
        return texts.only(is_candidate).as_vectors(settings)


class _WeightedTexts(NamedTuple):
    """Sparse TF-IDF vectors. ``ids`` has one entry per text; the rest have one per shingle, sorted by text and key."""

    ids: np.ndarray
    owners: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    holders: np.ndarray

    def only(self, text_mask: np.ndarray) -> "_WeightedTexts":
        shingle_mask = text_mask[self.owners]
        text_indices = np.cumsum(text_mask)[self.owners[shingle_mask]] - 1
        return _WeightedTexts(
            self.ids[text_mask],
            text_indices,
            self.keys[shingle_mask],
            self.weights[shingle_mask],
            self.holders[shingle_mask],
        )

    def count_of(self, shingles: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bincount(self.owners[shingles], minlength=len(self.ids))

    def weight_of(self, shingles: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bincount(
            self.owners[shingles], self.weights[shingles], len(self.ids)
        ).astype(np.float64)

    def rarest_part(self, threshold: float) -> np.ndarray:
        """Return each text's prefix: its rarest shingles, until the remaining weight alone cannot meet ``threshold``.

        The prefixes of two similar texts always share a shingle (prefix filtering; Chaudhuri et al., 2006).
        """
        order = np.lexsort((self.holders, self.owners))
        totals = self.weight_of()
        suffix_weights = (
            np.cumsum(totals)[self.owners]
            - np.cumsum(self.weights[order], dtype=np.float64)
            + self.weights[order]
        )
        return order[suffix_weights >= threshold * totals[self.owners]]

    def parity(self, shingles: np.ndarray) -> np.ndarray:
        """Build a bitmap per text, in which each of ``shingles`` flips one bit (Sandes et al., "Bitmap Filter", 2020).

        The Hamming distance between two bitmaps is a lower bound on how many of those shingles the texts differ in.
        """
        bit_positions = self.keys[shingles] % np.uint64(64 * _PARITY_WORDS)
        bitmaps = np.zeros((len(self.ids), _PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            (self.owners[shingles], bit_positions // 64),
            np.uint64(1) << bit_positions % 64,
        )
        return bitmaps.view(np.int64)

    def as_vectors(self, settings: NearDedupConfig) -> pa.Table:
        """Return one row per text. A text is ``distinctive`` if its prefix has only ``rare`` or unique shingles."""
        num_hashes = settings.bands * settings.rows_per_band
        signatures = compute_weighted_minhash(
            self.keys, self.weights, self.count_of(), num_hashes, settings.seed
        )
        is_shared = self.holders > 1
        prefix = self.rarest_part(settings.threshold - 2 * _ROUNDING_TOLERANCE)
        is_frequent = self.holders[prefix] > _RARE_HOLDERS
        rare_indices = prefix[is_shared[prefix] & ~is_frequent]
        return pa.table(
            {
                "doc_id": self.ids,
                "total": self.weight_of(),
                "shared": self.weight_of(is_shared),
                "keys": to_binary_array(
                    self.keys[is_shared], sizes_to_offsets(self.count_of(is_shared))
                ),
                "weights": to_binary_array(
                    self.weights[is_shared], sizes_to_offsets(self.count_of(is_shared))
                ),
                "bands": to_list_array(compute_band_keys(signatures, settings.bands)),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(self.count_of(rare_indices)),
                    self.keys[rare_indices].view(np.int64),
                ),
                "distinctive": self.count_of(prefix[is_frequent]) == 0,
                "parity": to_list_array(self.parity(is_shared)),
                "lightest": np.minimum.reduceat(
                    self.weights, sizes_to_offsets(self.count_of())[:-1]
                ),
            }
        )


def _build_shingle_vectors(
    docs: DataFrame, text_stats: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    corpus_size, text_bytes = text_stats.agg(count("*"), F.sum("size")).first()
    grid = Grid.sized_for(docs, text_bytes or 0, bytes_per_key=6)
    most_duplicated = (
        text_stats.filter(col("copies") >= _MANY_DUPLICATES_THRESHOLD)
        .orderBy(desc("copies"), "digest")
        .limit(_MAX_BROADCAST_DUPLICATES)
    )
    filtered_docs = (
        docs.join(
            broadcast(most_duplicated.select("digest", "first_id")), "digest", "left"
        )
        .filter(col("doc_id") == coalesce("first_id", "doc_id"))
        .drop("first_id")
    )

    def count_shingles(block: pa.Table) -> KeyCounts:
        return _Shingles(block, grid, settings.shingle_words).tally()

    def vectorize(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _Shingles(block, grid, settings.shingle_words).vectors(
            unpack_responses(responses), corpus_size, settings
        )

    blocks = grid.deal(filtered_docs, xxhash64("digest"))
    return grid.revisit(
        blocks, grid.shared_keys(blocks, count_shingles), vectorize, _VECTOR_SCHEMA
    )


def _cluster_similar_documents(
    vectors: DataFrame, duplicate_edges: DataFrame, threshold: float
) -> DataFrame:
    """Return the component roots of the graph linking exact duplicates and similar texts that share an LSH bucket.

    Each bucket member is first compared with the bucket's centre, the text with the highest fraction of shared weight.
    This connects a group of duplicates with one comparison per member. Members still in different clusters are then
    compared only if they could be similar. Distinctive texts must share a rare shingle, so boilerplate never makes them
    candidates. Other texts consist mostly of frequent shingles and must overlap sufficiently with the same centre.
    """
    banded = vectors.select(
        "doc_id", "total", "shared", "distinctive", explode("bands").alias("band")
    )
    centre_sort_key = struct(-col("shared") / col("total"), "doc_id")
    buckets = banded.groupBy("band").agg(
        min_by("doc_id", centre_sort_key).alias("centre"), count("*").alias("size")
    )
    buckets = materialize(buckets.filter(col("size") > 1))
    members = materialize(
        look_up(
            banded,
            buckets.drop("size"),
            ["band"],
            busy=is_hot_key(buckets, ["band"], "size"),
        )
    )

    centre_similarities = _similarities(
        members.filter(col("doc_id") != col("centre")), vectors
    )
    centre_edges = centre_similarities.filter(col("similarity") >= threshold).select(
        "doc_id", "centre"
    )
    roots = find_connected_components(centre_edges.union(duplicate_edges))

    mixed_members = _get_mixed_bucket_members(
        _with_class_id(members, roots), centre_similarities
    )
    non_distinctive = mixed_members.filter(~col("distinctive"))
    candidate_pairs = _find_rare_shingle_pairs(mixed_members, vectors).union(
        _find_pairs_by_similarity_bound(non_distinctive, vectors, threshold)
    )
    extra_edges = (
        _similarities(candidate_pairs, vectors)
        .filter(col("similarity") >= threshold)
        .select("doc_id", "centre")
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_connected_components(roots.union(extra_edges))
    )


def _get_mixed_bucket_members(
    members: DataFrame, centre_similarities: DataFrame
) -> DataFrame:
    """Return the non-centre members of buckets that span multiple clusters.

    ``is_stray`` flags outliers: members that are not in the centre's cluster. A text's weight splits into ``inside``
    (shared with the centre), ``outside`` (shared only with other texts) and the remainder, which is unique to it.
    """
    overlaps = centre_similarities.groupBy("doc_id", "centre").agg(
        F.max("common").alias("inside")
    )
    members = materialize(members.join(overlaps, ["doc_id", "centre"], "left"))
    centre_class_id = F.max(when(col("doc_id") == col("centre"), col("class_id")))
    mixed_buckets = (
        members.groupBy("band")
        .agg(
            centre_class_id.alias("main_class"),
            (F.min("class_id") != F.max("class_id")).alias("divided"),
            ceil(count("*") / _PART_SIZE).alias("parts"),
        )
        .filter("divided")
    )
    mixed_members = look_up(
        members.filter(col("doc_id") != col("centre")),
        materialize(mixed_buckets),
        ["band"],
    )
    derived_columns = {
        "is_stray": col("class_id") != col("main_class"),
        "outside": col("shared") - col("inside"),
    }
    return materialize(mixed_members.withColumns(derived_columns))


def _find_rare_shingle_pairs(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Find cross-cluster pairs whose prefixes share a rare shingle. The rarity cutoff bounds each group's size."""
    groups = (
        members.select("doc_id", "class_id")
        .distinct()
        .join(vectors.select("doc_id", "rare"), "doc_id")
        .select(
            struct("class_id", "doc_id").alias("holder"), explode("rare").alias("key")
        )
        .groupBy("key")
        .agg(sort_array(collect_set("holder")).alias("holders"))
        .filter(F.size(array_distinct("holders.class_id")) > 1)
        .select("holders")
        .distinct()
    )
    higher_class_docs = F.filter(
        "holders", lambda other: other["class_id"] > col("one.class_id")
    )
    return groups.withColumn("one", explode("holders")).select(
        "one.doc_id", explode(higher_class_docs["doc_id"]).alias("centre")
    )


def _find_pairs_by_similarity_bound(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find cross-cluster candidate pairs within each bucket. The outlier's id is returned in the ``centre`` column.

    The intersection of two texts is at most the smaller ``inside`` plus the smaller ``outside``. Members are binned
    into cells of similar weights, and each outlier is joined only to cells where that upper bound meets the threshold.
    The resulting pairs are then filtered by the Hamming distance between their parity bitmaps.
    """
    is_outlier = col("is_stray")
    total = col("total")
    weight_bins = (
        floor(value / _CELL_WIDTH)
        for value in (log(total), col("inside") / total, col("outside") / total)
    )
    binned = members.withColumn(
        "cell",
        xxhash64("band", is_outlier, pmod(F.hash("doc_id"), "parts"), *weight_bins),
    )
    with_bitmaps = materialize(
        binned.join(vectors.select("doc_id", "parity", "lightest"), "doc_id")
    )
    cells = binned.groupBy("band", "cell").agg(
        F.max("inside").alias("inside"),
        F.max("outside").alias("outside"),
        F.min("total").alias("total"),
        F.min(when(is_outlier, col("class_id"))).alias("least_stray_class"),
    )

    outlier = col("stray")
    max_intersection = least("inside", outlier["inside"]) + least(
        "outside", outlier["outside"]
    )
    can_meet_threshold = max_intersection >= threshold * (
        total + outlier["total"] - max_intersection
    )
    candidate_cells = (
        with_bitmaps.filter(is_outlier)
        .select("band", struct(*_OUTLIER_COLUMNS).alias("stray"))
        .join(cells, "band")
        .filter(
            can_meet_threshold
            & (
                isnull("least_stray_class")
                | (col("least_stray_class") < outlier["class_id"])
            )
        )
        .select("cell", "stray")
    )
    hamming_distance = sum(
        bit_count(col("parity")[i].bitwiseXOR(outlier["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    combined_weight = total + outlier["total"]
    min_difference = (
        combined_weight
        - col("shared")
        - outlier["shared"]
        + hamming_distance.cast("double") * least("lightest", outlier["lightest"])
    )
    return (
        with_bitmaps.join(candidate_cells, "cell")
        .filter(
            can_meet_threshold & (~is_outlier | (col("class_id") < outlier["class_id"]))
        )
        .filter(
            combined_weight - min_difference
            >= threshold * (combined_weight + min_difference)
        )
        .select("doc_id", outlier["doc_id"].alias("centre"))
    )


def _similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the intersection weight (``common``) and ``similarity`` of each distinct ``(doc_id, centre)`` pair."""
    pairs = materialize(pairs.select("doc_id", "centre").distinct())
    centre_vectors = vectors.select(
        col("doc_id").alias("centre"),
        *(col(name).alias(f"centre_{name}") for name in _VECTOR_COLUMNS),
    )
    with_doc_vectors = pairs.join(vectors.select("doc_id", *_VECTOR_COLUMNS), "doc_id")
    vector_pairs = look_up(
        with_doc_vectors, centre_vectors, ["centre"], busy=is_hot_key(pairs, ["centre"])
    )
    return materialize(
        vector_pairs.mapInArrow(
            _compute_similarities,
            "doc_id long, centre long, common double, similarity double",
        )
    )


def _compute_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def decode_arrays(column: pa.Array, dtype: type) -> Iterator[np.ndarray]:
        return (np.frombuffer(value.as_buffer(), dtype) for value in column)

    for batch in batches:
        doc_arrays, centre_arrays = (
            (
                decode_arrays(batch[f"{prefix}keys"], np.uint64),
                decode_arrays(batch[f"{prefix}weights"], np.float32),
            )
            for prefix in ("", "centre_")
        )
        intersection = np.fromiter(
            map(overlap, *doc_arrays, *centre_arrays), np.float64
        )
        union = (
            batch["total"].to_numpy() + batch["centre_total"].to_numpy() - intersection
        )
        id_columns = {name: batch[name] for name in ("doc_id", "centre")}
        yield pa.record_batch(
            {**id_columns, "common": intersection, "similarity": intersection / union}
        )


def _with_class_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    class_id = coalesce("root", "doc_id")
    return df.join(roots, col("doc_id") == col("node"), "left").select(
        *df.columns, class_id.alias("class_id")
    )
