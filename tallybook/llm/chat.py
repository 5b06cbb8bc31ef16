"""Format conversations as training windows within a token budget, applying loss to each assistant turn exactly once."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.frames import join_on_keys
from tallybook.llm.chat_spans import TokenBudget, choose_spans
from tallybook.llm.chat_template import render_turn
from tallybook.llm.corpus import text_or_empty
from tallybook.llm.shipping import CachedBroadcast
from tallybook.llm.tokens import TextEncoder, broadcast_encoder
from tallybook.llm.words import WordIndex, slice_bounds
from tallybook.operators.running import with_running_sums
from tallybook.session import task_count
from tallybook.skew import look_up, bloom_might_contain
from tallybook.storage.scratch import materialize

_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated long, n_tokens long, over_budget boolean, text string, "
    "loss_spans array<struct<start long, end long>>"
)
_TURN_SCHEMA = "conv_id long, position long, role string, marked string, text_start long, text_end long, tokens long"
_SPAN_SCHEMA = "conv_id long, start long, first_new long, end long, with_system boolean"
_ROWS_PER_BATCH = 1000

_Batches = Iterator[pa.RecordBatch]


class _Turn(NamedTuple):
    conv_id: int | None
    position: int
    role: str
    marked: str
    text_start: int
    text_end: int
    tokens: int


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    vocabulary: str | os.PathLike | None = None,
    section_turns: int = 512,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window contains complete turns, rendered with ``chat_template``, and ends on an assistant turn where possible. It
    starts with the conversation's leading system turn, if any, and as much history as ``budget`` allows.
    ``n_repeated`` counts the turns repeated from an earlier window, and ``first_turn`` is the 1-based position of the
    first new turn. ``loss_spans`` are the code point ranges in ``text`` of the new assistant messages; repeated ones
    are masked.

    Turns are never truncated: one that does not fit gets a window flagged ``over_budget``. A null role or text is
    treated as empty. Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows count
    as separate turns. Rows with a null ID form one conversation. Other columns are ignored. Empty input produces no
    windows.

    Conversations of up to ``section_turns`` turns need a single shuffle. For longer ones, the text is distributed
    across tasks and only the token counts are gathered in one task. Both paths produce the same windows.
    """
    render = partial(_render_turns, broadcast_encoder(turns.sparkSession, vocabulary))
    normalized = turns.select(
        col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("key", xxhash64("conv_id"))
    long_conversations = materialize(
        normalized.groupBy("key").count().where(col("count") > section_turns)
    )
    if not (long_count := long_conversations.count()):
        return _format_short_conversations(normalized, render, budget)
    # Bloom filter false positives are harmless: they only send short conversations down the long path.
    is_long = bloom_might_contain(long_conversations, "key", long_count)
    short_windows = _format_short_conversations(
        normalized.where(~is_long), render, budget
    )
    return short_windows.union(
        _format_long_conversations(
            normalized.where(is_long), render, budget, section_turns
        )
    )


def _format_short_conversations(
    turns: DataFrame, render: Callable[[_Batches], Iterator[_Turn]], budget: TokenBudget
) -> DataFrame:
    def build_windows(batches: _Batches) -> Iterator[tuple]:
        for _, group in groupby(render(batches), attrgetter("conv_id")):
            conv_turns = list(group)
            for span in choose_spans(
                ((turn.role, turn.tokens) for turn in conv_turns), budget
            ):
                yield _window(
                    conv_turns[: span.with_system]
                    + conv_turns[span.start - 1 : span.end - 1],
                    span.first_new,
                    budget,
                )

    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    numbered_turns = turns.repartition(
        task_count(turns.sparkSession), "conv_id"
    ).withColumn("position", position)
    return _map_rows(
        numbered_turns.sortWithinPartitions("conv_id", "position"),
        build_windows,
        _WINDOW_SCHEMA,
    )


def _format_long_conversations(
    turns: DataFrame,
    render: Callable[[_Batches], Iterator[_Turn]],
    budget: TokenBudget,
    section_turns: int,
) -> DataFrame:
    """Render turns in parallel, choose spans from per-section token counts, and join each span back to its turns."""

    def build_spans(batches: _Batches) -> Iterator[tuple]:
        sections = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for conv_id, conv_sections in groupby(sections, itemgetter("conv_id")):
            sizes = (
                (turn["role"], turn["tokens"])
                for section in conv_sections
                for turn in section["sizes"]
            )
            yield from ((conv_id, *span) for span in choose_spans(sizes, budget))

    def build_windows(batches: _Batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (first_new, _), window_rows in groupby(rows, itemgetter(0, 1)):
            yield _window([_Turn(*row[1:]) for row in window_rows], first_new, budget)

    num_tasks = task_count(turns.sparkSession)
    section = expr(f"position div {section_turns}").alias("section")
    sort_keys = [asc_nulls_last("turn"), "role", substring("text", 1, 64)]
    numbered_turns = with_running_sums(
        turns, ["conv_id"], sort_keys, {"position": lit(1)}, ties=["text"]
    )
    rendered = materialize(
        _map_rows(
            numbered_turns.repartition(num_tasks, "conv_id", section),
            render,
            _TURN_SCHEMA,
        )
    )

    sizes = sort_array(collect_list(struct("position", "role", "tokens"))).alias(
        "sizes"
    )
    section_sizes = (
        rendered.groupBy("conv_id", section).agg(sizes).repartition("conv_id")
    )
    spans = materialize(
        _map_rows(
            section_sizes.sortWithinPartitions("conv_id", "section"),
            build_spans,
            _SPAN_SCHEMA,
        )
    )

    positions = explode(
        when(col("start") < col("end"), sequence("start", col("end") - 1))
    )
    span_positions = spans.select("conv_id", "first_new", positions.alias("position"))
    system_turns = look_up(
        spans.where("with_system"), rendered.where(col("position") == 1), ["conv_id"]
    )
    columns = ["first_new", *_Turn._fields]
    window_turns = (
        join_on_keys(span_positions, rendered, ["conv_id", "position"])
        .select(columns)
        .union(system_turns.select(columns))
    )
    sorted_turns = window_turns.repartition(
        num_tasks, "conv_id", "first_new"
    ).sortWithinPartitions("conv_id", "first_new", "position")
    return _map_rows(sorted_turns, build_windows, _WINDOW_SCHEMA)


def _map_rows(
    df: DataFrame, generate_rows: Callable[[_Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields rows instead of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(batches: _Batches) -> _Batches:
        for chunk in batched(generate_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return df.mapInArrow(generate_batches, schema)


def _render_turns(
    encoder: CachedBroadcast[TextEncoder], batches: _Batches
) -> Iterator[_Turn]:
    for columns in (
        batch[start:end].to_pydict()
        for batch in batches
        for start, end in slice_bounds(batch["text"])
    ):
        rendered = list(map(render_turn, columns["role"], columns["text"]))
        _, offsets = encoder.value.encode(
            WordIndex(pa.array([rendered_text for rendered_text, _, _ in rendered]))
        )
        keys = zip(columns["conv_id"], columns["position"], columns["role"])
        yield from (
            _Turn(*key, *parts, n_tokens)
            for key, parts, n_tokens in zip(keys, rendered, np.diff(offsets).tolist())
        )


def _window(turns: list[_Turn], first_new: int, budget: TokenBudget) -> tuple:
    starts = accumulate((len(turn.marked) for turn in turns), initial=0)
    loss_spans = [
        (start + turn.text_start, start + turn.text_end)
        for start, turn in zip(starts, turns)
        if turn.role == "assistant" and turn.position >= first_new
    ]
    n_repeated = sum(turn.position < first_new for turn in turns)
    n_tokens = sum(turn.tokens for turn in turns)
    text = "".join(turn.marked for turn in turns)
    return (
        turns[0].conv_id,
        first_new,
        n_repeated,
        n_tokens,
        n_tokens > budget.tokens,
        text,
        loss_spans,
    )
