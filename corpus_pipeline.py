"""Five-stage pipeline from raw documents to packed training chunks. Each stage materializes its output as Parquet.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. The ``TABLES`` directory contains ``documents.parquet``
and ``labels.parquet``. All stages but the last preserve the input schema, including any extra columns. Every stage
processes texts of any length without truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from pyspark.sql.types import NumericType

from tallybook.llm import packing
from tallybook.llm.line_dedup import without_frequent_lines
from tallybook.llm.mixing import apply_mix, plan_mix
from tallybook.llm.near_dedup import drop_near_duplicates
from tallybook.llm.quality import drop_low_quality
from tallybook.plans.workspace import read_table
from tallybook.session import get_job_session
from tallybook.storage.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects: low-quality, toxic, null and empty texts.

    A null source or language forms its own site group, and duplicate rows are kept or dropped together. A document
    whose score equals the threshold is kept.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"), veto="toxic")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequent lines and recompute ``n_chars`` if it is present and numeric.

    Every row is kept, even if all its lines are removed. Null texts stay null, and duplicate rows count as one
    document. A frequent line is retained in all rows that tie for the largest id containing it.
    """
    deduped_df = without_frequent_lines(docs)
    if "n_chars" not in docs.columns or not isinstance(
        n_chars_type := docs.schema["n_chars"].dataType, NumericType
    ):
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast(n_chars_type))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Null and empty texts are duplicates of each other. Identical rows are reduced to one, but every row with a null id
    is kept. A pair whose similarity equals the threshold counts as a duplicate.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target.

    Texts without words are dropped. Null is treated as its own source, and rounding applies to each duplicate row
    separately. Ties in document size are broken by hash, so reruns are deterministic.
    """
    return apply_mix(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions, for ``packing.assemble_sequences``.

    A null or empty text yields only the end token, and duplicate rows are each packed. Extra columns are dropped.
    Ties in chunk length are broken by id and start offset, so reruns are deterministic.
    """
    return packing.pack(packing.tokenize(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(lambda: stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(get_job_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
