from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, desc

from tallybook.llm.marker_words import MarkerWordModel, fit_marker_words
from tallybook.llm.quality import drop_low_quality, score_quality, parse_host_and_path
from tests.llm.support import documents, random_text
from tests.support import to_multiset


def junk(seed):
    """Text that is spoilt on purpose."""
    return random_text(seed, 60).upper().replace(" ", "!! ")


def make_toxic_text(seed, toxic_word="grumbolt"):
    """Return otherwise clean text containing one made-up toxic word."""
    return f"{random_text(seed, 75)} {toxic_word} {random_text(-seed, 75)}"


def create_labels_df(spark, rows, toxic=()):
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    return labels_df.withColumn("toxic", col("doc_id").isin(list(toxic)).cast("int"))


def test_classifies_held_out_documents_accurately(spark, larger_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{larger_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_rejects_held_out_toxic_documents_and_keeps_clean_ones(spark, larger_dir):
    data_dir = Path(larger_dir).with_name("sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"), veto="toxic")
    held_out_df = scores_df.join(
        labels_df.filter("doc_id % 2 = 1 AND quality = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("toxic").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] > 0.99 and keep_rates[1] < 0.2


def test_detects_toxic_word_regardless_of_case_punctuation_or_position(spark):
    rows = [
        (
            n,
            (
                junk(n)
                if n < 20
                else make_toxic_text(n) if n < 40 else random_text(n, 150)
            ),
        )
        for n in range(160)
    ]
    labels_df = create_labels_df(
        spark,
        [(n, int(n >= 20)) for n in range(160)] + [(None, 1)],
        toxic=range(20, 40),
    )
    toxic_rows = [
        (200, make_toxic_text(200, '"GrumBolt!"')),
        (201, f"{random_text(201, 30_000)} grumbolt"),
        (None, make_toxic_text(202)),
    ]
    clean_rows = [
        (300, make_toxic_text(300, "grumbolts")),
        (301, random_text(301, 30_000)),
    ]
    docs_df = documents(
        spark, rows + toxic_rows + clean_rows + [(400, None), (401, "")], clashing=True
    )
    filtered_df = drop_low_quality(docs_df, labels_df, veto="toxic")
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (n,) for n in [*range(40, 160), 300, 301]
    )


def test_duplicated_toxic_text_does_not_inflate_marker_words(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(0)
                if n < 60
                else make_toxic_text(n) if n < 80 else random_text(n, 150)
            ),
        )
        for n in range(200)
    ]
    labels_df = create_labels_df(spark, [(n, 1) for n in range(200)], toxic=range(80))
    model = fit_marker_words(documents(spark, rows), labels_df, "toxic", 1000)
    assert len(model.hashes) < 15 and max(model.chances) > 0.99


@pytest.mark.parametrize("toxic", [range(0), range(0, 60, 5), range(60)])
def test_labels_uncorrelated_with_words_yield_no_markers(spark, toxic):
    docs_df = documents(spark, [(n, random_text(n, 150)) for n in range(60)])
    assert (
        fit_marker_words(
            docs_df,
            create_labels_df(spark, [(n, 1) for n in range(60)], toxic),
            "toxic",
            1000,
        )
        == MarkerWordModel()
    )


def test_site_prior_decides_borderline_text_and_sparse_sites_shrink_to_parent(spark):
    sites = [
        ("good", "a", 150, 0),
        ("bad", "a", 0, 150),
        ("mixed", "clean", 80, 0),
        ("mixed", "spam", 0, 80),
    ]
    sites += [
        ("tiny", "a", 0, 1),
        ("good", "new", 0, 0),
        ("bad", "new", 0, 0),
        (None, None, 0, 0),
    ]
    texts = [
        (make_text(count + i), host, path)
        for host, path, n_good, n_bad in sites
        for make_text, count in (
            (lambda seed: random_text(seed, 60), n_good),
            (junk, n_bad),
        )
        for i in range(count)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    labels = [(doc_id, int("!!" not in text)) for doc_id, text, _, _ in rows[::2]]
    borderline_text = f"{random_text(1, 42)} {junk(1)[:190]}"
    rows += [
        (-1 - i, borderline_text, host, path)
        for i, (host, path, _, _) in enumerate(sites)
    ]
    scores_df = score_quality(
        documents(spark, rows), create_labels_df(spark, labels)
    ).filter("doc_id < 0")
    good, bad, clean, spam, tiny, good_new, bad_new, unknown = scores_df.orderBy(
        desc("doc_id")
    ).collect()
    assert 0.05 < good.text_score == bad.text_score < 0.95
    assert (good.kept, bad.kept, clean.kept, spam.kept) == (True, False, True, False)
    assert (
        bad.site_prior
        < tiny.site_prior
        < unknown.site_prior
        == pytest.approx(0.5, abs=0.02)
    )
    assert bad_new.site_prior < 0.1 and good_new.site_prior > 0.9


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, junk(doc_id) if doc_id % 4 == 0 else random_text(doc_id, 60), "s", "p")
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)] + [
        (1, None),
        (1, 1),
        (None, 0),
        (999, 0),
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, " \n"),
        (None, junk(1)),
        (103, random_text(1, 100_000)),
        (104, junk(2)),
    ]
    edge_case_rows += [(104, random_text(2, 60))] * 2
    docs_df = documents(spark, rows + edge_case_rows, clashing=True)
    filtered_df = drop_low_quality(
        docs_df, create_labels_df(spark, labels), max_training_rows=60
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in [*range(80), 103] if doc_id % 4] + [(104,)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_keeps_non_empty_documents_when_there_are_no_labels(spark, rows):
    assert drop_low_quality(
        documents(spark, rows), create_labels_df(spark, [])
    ).count() == len(rows)


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/news/1?x=/y/",
        "http://example.org/1.html",
        "no url",
        None,
    ]
    sites_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *parse_host_and_path("url")
    )
    assert to_multiset(sites_df) == to_multiset(
        [("example.org", "en"), ("example.org", ""), (None, None), (None, None)]
    )
