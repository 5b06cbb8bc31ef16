import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tallybook.llm import tokens
from tallybook.llm.packing import assemble_sequences, pack, tokenize
from tallybook.llm.packing_plan import (
    enumerate_exact_combinations,
    plan_packing,
    solve_repeat_counts,
)
from tallybook.llm.words import WordIndex
from tests.llm.support import documents, random_text
from tests.support import to_multiset

# Synthetic texts that exercise normalisation, special tokens and unusual whitespace.
EDGE_CASE_TEXTS = [
    "",
    " \n",
    "ΟΔΟΣ İx é ́e",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "it 's\xa0x\x1cy\x85z\0",
    "é" * 9000,
    "😀 1234",
]
EDGE_CASE_TEXTS += [
    "J\u030c Ja\u030c A. Ab, it's. It'S, a!. .a., é. <|ENDOFTEXT|>. Zz<|endoftext|>, @A [z. `b,"
]


def get_tokenizer_path(name=tokens.DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(text, name=tokens.DEFAULT_VOCABULARY, cache={}):
    tokenizer = cache.get(name) or cache.setdefault(
        name, Tokenizer.from_file(str(get_tokenizer_path(name)))
    )
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 6)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 2000)
    encoder = tokens.TextEncoder(get_tokenizer_path(name).read_text())
    for seed in range(12):
        texts = [
            None,
            random_text(seed, 150, vocabulary=300),
            EDGE_CASE_TEXTS[seed % len(EDGE_CASE_TEXTS)],
        ]
        ids, offsets = encoder.encode(WordIndex(pa.array(texts)))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            encode_reference_ids(text, name) for text in texts
        ]


def test_packs_every_token_once_with_little_padding(spark):
    rng = random.Random(1)
    texts = [
        random_text(seed, int(rng.lognormvariate(3, 1))) for seed in range(600)
    ] + [*EDGE_CASE_TEXTS, None, random_text(0, 5000)]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (None, "no id"),
        *((1000 + i, "same words") for i in range(300)),
    ]
    packed_df = pack(
        tokenize(documents(spark, rows, clashing=True), window=256), window=256
    )
    chunks = packed_df.collect()

    expected = [(doc_id, [*encode_reference_ids(text), 2]) for doc_id, text in rows]
    assert to_multiset(
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            c.length,
            *np.frombuffer(c.ids, "<u4").tolist(),
        )
        for c in chunks
    ) == to_multiset(
        (
            doc_id,
            start,
            len(ids),
            len(ids[start : start + 256]),
            *ids[start : start + 256],
        )
        for doc_id, ids in expected
        for start in range(0, len(ids), 256)
    )
    sequence_bytes = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.offset == len(sequence_bytes[chunk.sequence_id])
        sequence_bytes[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequence_bytes.values())) == 4 * 256
    assert sum(map(len, sequence_bytes.values())) > 0.99 * 4 * 256 * len(sequence_bytes)
    for sequence in assemble_sequences(packed_df, window=256).collect():
        ids = sequence_bytes[sequence.sequence_id]
        assert sequence.ids == (
            ids if sequence.n_tokens.bit_count() == 1 else ids.ljust(4 * 256, b"\0")
        )


def test_pack_preserves_input_columns_and_respects_prime_window_size(spark):
    rows = [(doc_id, 0, 1 + doc_id * 37 % 1031) for doc_id in range(1031)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    packed_df = pack(
        chunks_df.withColumns(
            {name: lit("own") for name in ("piece", "bin", "rank", "offset")}
        ),
        window=1031,
    )
    assert packed_df.select("piece", "bin", "rank").distinct().collect() == [
        ("own",) * 3
    ]
    assert packed_df.agg(
        F.count("*"), F.max(col("offset") + col("length"))
    ).first() == (1031, 1031)
    with pytest.raises(ValueError, match="length from 1 to 1000"):
        pack(chunks_df, window=1000)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack(tokenize(documents(spark, [])))).collect() == []


def test_solver_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 900, 24))
    combinations = enumerate_exact_combinations(list(range(24, 0, -1)), 24, 3)
    assert len(combinations) == 61
    repeat_counts = solve_repeat_counts(combinations, histogram)
    used_counts = np.bincount(combinations.ravel(), np.repeat(repeat_counts, 3), 25)
    gradient = (np.arange(25) * (histogram - used_counts))[combinations].sum(axis=1)
    assert (
        repeat_counts.min() >= 0
        and gradient.max() < 0.5
        and np.abs(gradient[repeat_counts > 0]).max() < 1e-6
    )


@pytest.mark.parametrize("scale", [1, 1000, 10**9])
def test_plan_assigns_each_chunk_once_and_has_bounded_size(scale):
    sizes = np.random.default_rng(2).lognormal(4.4, 0.9, 5000).astype(int) % 512 + 1
    histogram = np.bincount(sizes, minlength=513) * scale
    plan = plan_packing(histogram)
    used_counts = Counter()
    for sizes, count in plan:
        assert sum(size * per_sequence for size, per_sequence in sizes.items()) <= 512
        used_counts.update(
            {size: per_sequence * count for size, per_sequence in sizes.items()}
        )
    assert [used_counts[size] for size in range(513)] == histogram.tolist()
    assert histogram @ np.arange(513) > 0.995 * 512 * sum(count for _, count in plan)
    assert len(plan) < 2000
