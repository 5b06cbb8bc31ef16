"""End-to-end tests of the five pipeline stages on a synthetic corpus with known edge cases."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import documents, replace_random_words, random_text
from tests.llm.test_packing import encode_reference_ids
from tests.llm.test_quality import junk, create_labels_df, make_toxic_text
from tests.support import to_multiset

BOILERPLATE_LINE = "all rights in this page are kept by its several owners"


def write_pipeline_inputs(spark, data_dir, rows, labels, toxic=()):
    documents(spark, rows, clashing=True).selectExpr(
        "*", "length(text) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, labels, toxic).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output columns and rows, keyed by stage name."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (n, random_text(n, 150) + f"\n{BOILERPLATE_LINE}" * (n < 10), f"s{n % 3}", "en")
        for n in range(60)
    ]
    junk_rows = [(n, junk(n), f"s{n % 3}", "en") for n in range(100, 120)]
    duplicate_rows = [
        (200, clean_rows[20][1], "s0", "en"),
        (201, replace_random_words(clean_rows[21][1], 1, 1), "s1", "en"),
        clean_rows[22],
    ]
    edge_case_rows = [
        (300, None, None, None),
        (301, "", "s0", None),
        (302, random_text(302, 30_000), None, None),
        (None, random_text(303, 150), "s0", "en"),
    ]
    toxic_rows = [(n, make_toxic_text(n), f"s{n % 3}", "en") for n in range(400, 420)]
    labels = [
        (row[0], int(row not in junk_rows))
        for row in clean_rows + junk_rows + toxic_rows[:15]
    ]
    data_dir = write_pipeline_inputs(
        spark,
        corpus_dir,
        clean_rows + junk_rows + toxic_rows + duplicate_rows + edge_case_rows,
        labels,
        toxic=range(400, 415),
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    stage_outputs["input"] = docs_df.columns, docs_df.collect()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        stage_outputs[name] = docs_df.columns, docs_df.collect()
    return stage_outputs


def ids(outputs, stage):
    return Counter(row.doc_id for row in outputs[stage][1])


def test_stages_before_packing_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        columns, rows = outputs[name]
        assert columns == outputs["input"][0]
        assert {
            (row.doc, row.kept, row["a.b"], row.n_chars - len(row.text)) for row in rows
        } == {("own",) * 3 + (0,)}


def test_removes_junk_toxic_boilerplate_and_duplicates_but_keeps_clean_documents(
    outputs,
):
    clean_ids = [*range(60), 302, None]
    assert (
        ids(outputs, "quality_classifier")
        == ids(outputs, "line_dedup")
        == Counter([*clean_ids, 200, 201, 22])
    )
    assert [
        row.doc_id for row in outputs["line_dedup"][1] if BOILERPLATE_LINE in row.text
    ] == [9]
    assert ids(outputs, "near_dedup") == Counter(clean_ids)


def test_source_mix_upsamples_documents_and_every_copy_is_packed(outputs):
    copy_counts = ids(outputs, "source_mix")
    assert copy_counts.keys() <= ids(outputs, "near_dedup").keys() and set(
        copy_counts.values()
    ) == {1, 2}
    expected = Counter(
        (row.doc_id, token)
        for row in outputs["source_mix"][1]
        for token in [*encode_reference_ids(row.text), 2]
    )
    chunks = outputs["packing"][1]
    assert (
        Counter(
            (row.doc_id, token)
            for row in chunks
            for token in np.frombuffer(row.ids, "<u4").tolist()
        )
        == expected
    )
    assert max(row.offset + row.length for row in chunks) == 4096


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_downstream_stages_handle_null_and_empty_text_without_adding_columns(spark):
    text = random_text(1, 40)
    rows = [
        (1, None, "a", "en"),
        (2, "", "a", "en"),
        (3, text, "a", "en"),
        (4, random_text(2, 40), "a", "en"),
    ]
    docs_df = documents(spark, rows)
    results = {
        name: stage(spark, docs_df, "unused").collect()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert to_multiset(results["line_dedup"]) == to_multiset(rows)
    assert to_multiset(results["near_dedup"]) == to_multiset([rows[0], *rows[2:]])
    assert (
        set(to_multiset(results["source_mix"])) == set(rows[2:])
        and len(results["source_mix"]) == 3
    )
    lengths = {row.doc_id: row.length for row in results["packing"]}
    assert [lengths[doc_id] for doc_id in (1, 2, 3)] == [
        1,
        1,
        len(encode_reference_ids(text)) + 1,
    ]
