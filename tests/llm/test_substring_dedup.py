import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.substring_dedup import remove_repeated_spans
from tallybook.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents, replace_random_words, random_text, split_words
from tests.support import to_multiset, get_physical_plan


def brute_force_dedup(rows, window):
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    for doc_id, rank, words in docs:
        duplicate_starts = (
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        )
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def collect_dedup_results(result_df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_df.collect()
    )


def make_overlapping_corpus():
    rng = random.Random(5)
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    rows = [
        (900, long_text),
        (901, replace_random_words(long_text, 3, 200)),
        (-4, random_text(4, 13)),
        (902, random_text(4, 13).replace(" ", "\x0b\t")),
    ]
    rows += [
        (
            doc_id,
            f"{random_text(doc_id, rng.randrange(30))} {passage} {random_text(-doc_id, 9)}",
        )
        for doc_id in range(10, 70)
    ]
    rows += [
        (doc_id, replace_random_words(passage, doc_id, 2)) for doc_id in range(100, 130)
    ]
    rows += [
        (doc_id, random_text(doc_id, 150, vocabulary=2)) for doc_id in range(200, 230)
    ]
    rows += [
        (300, "la " * 400),
        (301, "la " * 13),
        (302, "la " * 12),
        (303, None),
        (304, ""),
        (305, " \n "),
    ]
    rows += [
        (400, random_text(40, 20)),
        (400, random_text(40, 20)),
        (400, random_text(40, 25)),
        (None, passage),
        (None, random_text(41, 20)),
    ]
    return rows


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"broadcast_pieces": 0},
        {"broadcast_pieces": 0, "crowded_holders": 2},
        {"window": 4, "crowded_holders": 9},
    ],
)
def test_all_execution_strategies_match_brute_force(spark, division):
    rows = make_overlapping_corpus()
    result_df = remove_repeated_spans(documents(spark, rows, clashing=True), **division)
    assert collect_dedup_results(result_df) == to_multiset(
        brute_force_dedup(rows, division.get("window", 13))
    )


def test_removes_maximal_spans_and_preserves_whitespace_in_unchanged_text(spark):
    rows = [(1, "a b\n c d  e"), (2, "x\ty a b c d e z\nz b c d"), (3, None)]
    result = {
        row.doc_id: row
        for row in remove_repeated_spans(documents(spark, rows), window=3).collect()
    }
    assert (result[1].text, result[1].removed, result[3].text) == (
        "a b\n c d  e",
        [],
        None,
    )
    assert (result[2].text, result[2].removed) == ("x\ty z\nz", [(2, 7), (9, 12)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_all_three_passes_reuse_one_shuffle_exchange(spark, sample_dir):
    result_df = remove_repeated_spans(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", max_size=14), max_size=5),
    st.text("abc", max_size=20),
    st.integers(1, 5),
    st.integers(0, 5),
)
def test_suffix_automaton_detects_windows_seen_in_earlier_documents(
    passages, text, window, doc_id
):
    automaton = SuffixAutomaton()
    for passage_id, passage in enumerate(passages):
        automaton.add(passage, passage_id)
    windows = (text[start : start + window] for start in range(len(text) - window + 1))
    assert automaton.seen_before(text, window, doc_id) == [
        any(w in p for p in passages[:doc_id]) for w in windows
    ]
