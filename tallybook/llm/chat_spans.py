"""Select the turns of each training window, using only their roles and prefix sums of their token counts."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain
from typing import NamedTuple

# Turns are buffered in batches of this size, and evicted once no later window can include them.
_TURNS_AT_ONCE = 4096


@dataclass(frozen=True)
class TokenBudget:
    """The token limit of a window, and limits on how much preceding history it may repeat."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class WindowSpan(NamedTuple):
    """The turns of one window: the leading system turn if ``with_system``, then the positions in ``[start, end)``.

    Positions are 1-based. Those before ``first_new`` are repeated from an earlier window.
    """

    start: int
    first_new: int
    end: int
    with_system: bool


def choose_spans(
    turns: Iterable[tuple[str, int]], budget: TokenBudget
) -> Iterator[WindowSpan]:
    """Yield the window spans of one conversation of any length, given each turn's role and token count."""
    turns = iter(turns)
    role, tokens = next(turns)
    with_system = role == "system"
    capacity, buffer, offset = (
        (budget.tokens - tokens, [], 2)
        if with_system
        else (budget.tokens, [(role, tokens)], 1)
    )
    cursor, first_new = 0, 1
    for batch in chain(batched(turns, _TURNS_AT_ONCE), [()]):
        buffer += batch
        prefix_sums = list(accumulate((tokens for _, tokens in buffer), initial=0))
        while cursor < len(buffer):
            # Trim history to make room for the first new turn, then fill the remaining budget with new turns.
            min_prefix_sum = max(
                prefix_sums[cursor] - budget.history_tokens,
                prefix_sums[cursor + 1] - capacity,
            )
            start = min(
                cursor,
                max(
                    cursor - budget.history_turns,
                    bisect_left(prefix_sums, min_prefix_sum),
                ),
            )
            end = max(
                cursor + 1, bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
            )
            if end < len(buffer):
                end = next(
                    (
                        candidate
                        for candidate in range(end, cursor, -1)
                        if buffer[candidate - 1][0] == "assistant"
                    ),
                    end,
                )
            elif batch:
                break
            yield WindowSpan(offset + start, first_new, offset + end, with_system)
            cursor, first_new = end, offset + end
        n_evicted = max(cursor - budget.history_turns, 0)
        buffer, cursor, offset = (
            buffer[n_evicted:],
            cursor - n_evicted,
            offset + n_evicted,
        )
    if first_new == 1:
        yield WindowSpan(offset, first_new, offset, with_system)
