"""Queries that run each operator with its production settings on a directory of Parquet tables.

These queries return counts and digests rather than texts, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallybook.llm import packing
from tallybook.llm.corpus import text_or_empty
from tallybook.llm.line_dedup import drop_frequent_lines
from tallybook.llm.mixing import plan_mix
from tallybook.llm.near_dedup import cluster_near_duplicates
from tallybook.llm.quality import score_quality
from tallybook.llm.repetition import apply_quality_rules
from tallybook.llm.secret_scan import BASE_RULES, find_secrets
from tallybook.llm.substring_dedup import remove_repeated_spans
from tallybook.llm.top_k import quantize, top_inner_products
from tallybook.plans.workspace import read_table


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts after substring deduplication, and a digest of the rest."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    chunks_df = packing.tokenize(_read_documents(spark, data_dir), vocabulary)
    return packing.pack(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the ``BASE_RULES`` findings.

    Each span covers its rule's full match, so an assignment's span runs from the keyword to the end of the value.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the representative to keep."""
    clusters_df = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and whether it is kept. Low-quality and toxic documents are rejected.

    The source is used as the host, and the language as the path.
    """
    scores_df = score_quality(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        veto="toxic",
    )
    return scores_df.select("doc_id", "kept", "score", "text_score", "site_prior")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    return apply_quality_rules(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(_read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text."""
    return drop_frequent_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
