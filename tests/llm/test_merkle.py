"""Compare Merkle manifests with a level-by-level reference implementation in plain Python. All rows are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, reverse, when

from tallybook.llm.merkle import (
    TreeConfig,
    build_manifest,
    compute_root_from_proof,
    verify_rows,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    nodes, indices, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % fanout
            proof.append(
                (
                    "".join(nodes[start:index]),
                    "".join(nodes[index + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        indices = [index // fanout for index in indices]
    return nodes[0], proofs


def build_expected_manifest(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_reference_tree(
            [compute_leaf_hash(row) for row in rows_by_source[source]], fanout
        )
        for source in sources
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (
            row[0],
            source,
            compute_leaf_hash(row),
            subroot,
            root,
            tuple(proof + subroot_proof),
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def collect_manifest_tuples(manifest_df) -> list[tuple]:
    return [(*row[:5], tuple(map(tuple, row.proof))) for row in manifest_df.collect()]


@pytest.mark.parametrize("shape", [TreeConfig(), TreeConfig(3, 1), TreeConfig(2, 2)])
def test_proofs_match_reference_across_tree_sizes_and_partitioning(
    spark, shape, many_small_partitions
):
    sizes = [*range(1, 31), 81, 82, 244, 730]
    doc_ids = iter(random.Random(0).sample(range(-(10**12), 10**12), sum(sizes)))
    rows = [
        (next(doc_ids), f"s{size}", "en", 1, "x") for size in sizes for _ in range(size)
    ]
    manifest_df = build_manifest(spark.createDataFrame(rows, SCHEMA), shape)
    assert to_multiset(collect_manifest_tuples(manifest_df)) == to_multiset(
        build_expected_manifest(rows, shape.fanout)
    )
    assert manifest_df.filter(
        compute_root_from_proof("leaf", "proof") != col("root")
    ).isEmpty()


def test_hashes_edge_case_rows_and_detects_tampering(spark):
    rows = [
        (1, None, None, None, None),
        (2, None, "", 0, ""),
        (3, "", "-", -1, "é" * 300_000),
    ]
    rows += [
        (None, "a", "en", 1, "x"),
        *[(4, "a", "en", 1, "y")] * 3,
        (4, "a", "en", 1, "z"),
    ]
    rows += [(5, "～", "en", 1, "1:x"), (6, "😀", "en", 1, "\n")]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["leaf", "item", "tree", "copy", "root", "a.b"], lit("own"))
    )
    manifest_df = build_manifest(conflicting_df, TreeConfig(3, 1), note=col("leaf"))
    assert to_multiset(collect_manifest_tuples(manifest_df)) == to_multiset(
        build_expected_manifest(rows)
    )
    assert to_multiset(manifest_df.select("note")) == to_multiset(
        [("own",)] * len(rows)
    )

    tampered_docs_df = docs_df.withColumn(
        "text", when(col("doc_id") == 2, None).otherwise(col("text"))
    )
    tampered_manifest_df = manifest_df.withColumn(
        "proof", when(col("doc_id") == 5, reverse("proof")).otherwise(col("proof"))
    )
    verification_df = verify_rows(
        tampered_docs_df, tampered_manifest_df, build_expected_manifest(rows)[0][4]
    )
    assert to_multiset(verification_df) == to_multiset(
        (row[0], row[0] not in (2, 5)) for row in rows
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    row = (1, "a", "en", 1, "x")
    assert collect_manifest_tuples(
        build_manifest(spark.createDataFrame([row], SCHEMA))
    ) == [(1, "a", *[compute_leaf_hash(row)] * 3, ())]
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
