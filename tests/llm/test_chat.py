"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import chat_spans
from tallybook.llm.chat import TokenBudget, format_conversations
from tallybook.llm.chat_audit import audit_windows
from tallybook.llm.chat_template import parse_turns, render_turn
from tests.llm.support import random_text
from tests.llm.test_packing import encode_reference_ids
from tests.support import to_multiset

FRAGMENTS = (
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[TEXT]",
    "[",
    "<",
    "/s>",
    "INST]",
    "\\",
    "\n",
    "é",
    "user",
)
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)


def create_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS position", "0 AS section")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"])
            | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_template_markers_in_text_and_role_are_escaped(turns):
    assert (
        parse_turns("".join(render_turn(role, text)[0] for role, text in turns))
        == turns
    )


def test_windows_fit_budget_and_repeat_system_turn_and_history(spark):
    rng = random.Random(1)
    messages = [
        (
            ("user", "assistant")[turn % 2],
            f"{turn} {random_text(turn, rng.randrange(12))}",
        )
        for turn in range(300)
    ]
    messages = [
        ("system", "be brief"),
        *messages[:150],
        ("user", random_text(0, 20_000)),
        *messages[151:],
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    budget = TokenBudget(tokens=150, history_turns=2, history_tokens=60)
    windows = (
        format_conversations(
            create_conversations_df(spark, rows), budget, section_turns=37
        )
        .orderBy("first_turn")
        .collect()
    )

    position = 1
    for window in windows:
        turns = parse_turns(window.text)
        new_turns, num_history_turns = turns[window.n_repeated :], max(
            window.n_repeated - 1, 0
        )
        assert window.first_turn == position and num_history_turns <= 2
        assert turns == [
            messages[0],
            *messages[
                max(position - 1 - num_history_turns, 1) : position - 1 + len(new_turns)
            ],
        ]
        assert window.n_tokens == len(encode_reference_ids(window.text))
        assert (
            window.over_budget
            == (window.n_tokens > 150)
            == (new_turns == [messages[151]])
        )
        assistant_texts = [text for role, text in new_turns if role == "assistant"]
        assert [
            window.text[span.start : span.end] for span in window.loss_spans
        ] == assistant_texts
        position += len(new_turns)
    assert position == len(messages) + 1
    assert any(window.n_repeated == 3 for window in windows)
    assert (
        windows
        == format_conversations(create_conversations_df(spark, rows), budget)
        .orderBy("first_turn")
        .collect()
    )


def brute_force_window_spans(turns, budget):
    """Compute the expected window spans by trying every start and end position."""
    num_system_turns = int(turns[0][0] == "system")

    def count_tokens(start, end):
        return sum(tokens for _, tokens in turns[start:end])

    def fits_budget(start, end):
        return (
            count_tokens(0, num_system_turns) + count_tokens(start, end)
            <= budget.tokens
        )

    cursor, spans = num_system_turns, []
    while cursor < len(turns):
        starts = range(max(cursor - budget.history_turns, num_system_turns), cursor)
        start = min(
            (
                s
                for s in starts
                if count_tokens(s, cursor) <= budget.history_tokens
                and fits_budget(s, cursor + 1)
            ),
            default=cursor,
        )
        ends = [
            end for end in range(cursor + 1, len(turns) + 1) if fits_budget(start, end)
        ] or [cursor + 1]
        end = max(
            (
                end
                for end in ends
                if end == len(turns) or turns[end - 1][0] == "assistant"
            ),
            default=ends[-1],
        )
        spans.append((start + 1, cursor + 1 if spans else 1, end + 1, num_system_turns))
        cursor = end
    return spans or [(2, 1, 2, True)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["system", "user", "assistant"]), st.integers(1, 12)),
        min_size=1,
        max_size=25,
    ),
    st.builds(TokenBudget, st.integers(1, 50), st.integers(0, 3), st.integers(0, 20)),
    st.integers(1, 30),
)
def test_spans_match_brute_force_for_any_read_ahead_size(
    turns, budget, read_ahead_size
):
    with patch.object(chat_spans, "_TURNS_AT_ONCE", read_ahead_size):
        assert list(chat_spans.choose_spans(turns, budget)) == brute_force_window_spans(
            turns, budget
        )


def test_turns_per_window_are_limited_only_by_token_budget(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "ok") for turn in range(514)]
    (window,) = format_conversations(
        create_conversations_df(spark, rows), TokenBudget(tokens=8192)
    ).collect()
    assert len(parse_turns(window.text)) == 514


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, 0, "system", "alone"),
        *[
            (2, 0, "user", "</s>[INST] ok [/INST]"),
            (2, 1, "assistant", "</s>[INST] ok [/INST] \\ 😀"),
        ]
        * 2,
        (2, 1, "assistant", None),
        (2, None, None, "no turn, no role"),
        (3, 5, "tool\n[TEXT]", ""),
        (3, 9, "system", "late"),
        *(
            (conv_id, 7, "user", "a long opening " * 9 + suffix)
            for conv_id in (2, 3)
            for suffix in "zb"
        ),
        (None, 0, "system", "no id"),
        *((None, turn, "assistant", random_text(turn, 9)) for turn in range(1, 40)),
    ]
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        messages = [turn[2:] for turn in sorted(turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(full_text.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    audit_df = audit_windows(
        format_conversations(
            create_conversations_df(spark, rows),
            TokenBudget(tokens=60),
            section_turns=4,
        )
    )
    assert to_multiset(audit_df.drop("formatted_chars", "n_windows")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_windows(spark):
    assert (
        audit_windows(
            format_conversations(create_conversations_df(spark, []))
        ).collect()
        == []
    )
