from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.repetition import (
    METRIC_COLUMNS,
    apply_quality_rules,
    compute_repetition_metrics,
)
from tallybook.llm.words import WordIndex
from tests.llm.support import documents, random_text, split_words
from tests.support import to_multiset

FRAGMENTS = (
    "a ",
    "b ",
    "a b a b a ",
    "é😀 ",
    "\n",
    "\r\n",
    "a\n",
    "\t",
    "<#",
    "\xa0",
    "\0",
    "x" * 31,
    "y" * 9,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
    }
    for size in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(size))))
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        metrics[f"dup_{size}gram_chars"] = sum(
            len(words[i]) for i in repeated_positions
        )
        metrics[f"top_{size}gram_chars"] = max(
            (n * len("".join(ngram)) for ngram, n in counts.items() if n > 1), default=0
        )
        if size == 8:
            metrics["n_repeat_words"] = len(repeated_positions)
    return metrics


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_metrics_match_brute_force(texts):
    actual = compute_repetition_metrics(WordIndex(pa.array(texts, pa.string())))
    expected = list(map(brute_force, texts))
    assert {name: actual[name].tolist() for name in METRIC_COLUMNS} == {
        name: [metrics[name] for metrics in expected] for name in METRIC_COLUMNS
    }


def test_quality_rules_handle_threshold_boundaries_and_edge_case_rows(spark):
    def make_text_with_repeat(n_words):
        return (
            f"{random_text(1, 15)} {random_text(2, n_words - 30)} {random_text(1, 15)}"
        )

    rows = [
        (1, random_text(1, 19)),
        (2, random_text(1, 20)),
        (2, random_text(1, 20)),
        (3, None),
        (4, ""),
        (None, random_text(3, 200_000)),
    ]
    rows += [
        (5, make_text_with_repeat(99)),
        (6, make_text_with_repeat(100)),
        (7, random_text(4, 50).replace(" ", " | ")),
    ]
    result_df = apply_quality_rules(documents(spark, rows, clashing=True))
    assert to_multiset(
        result_df.select("doc_id", "base_failed", "kept", "doc")
    ) == to_multiset(
        [(doc_id, True, False, "own") for doc_id in (1, 3, 4, 5)]
        + [(doc_id, False, True, "own") for doc_id in (2, 2, None)]
        + [(doc_id, False, False, "own") for doc_id in (6, 7)]
    )
    assert result_df.filter("doc_id = 7").first().failed_rules == ["symbols"]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
