"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row_hash",
    "block",
    "lines",
    "positions",
    "size",
    "copies",
    "kept",
    "root",
    "piece",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text[, source, lang])`` rows, adding ``CONFLICTING_COLUMNS`` if ``clashing``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(3)
    return (
        docs_df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))
        if clashing
        else docs_df
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def _make_word(word_id: int) -> str:
    syllables = ("ta", "ri", "mon", "é", "ul", "se", "kra", "no", "vi", "od")
    return "".join(syllables[int(digit)] for digit in str(word_id))
