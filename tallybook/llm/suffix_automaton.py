"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Accepts every word-level substring of the added passages. Passages must be added in ascending document order."""

    def __init__(self):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first_document = [0]

    def add(self, words: Sequence[Hashable], doc_id: int) -> None:
        transitions = self._moves
        link = self._link
        depth = self._depth
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._state_after(last, word)
                continue
            state, last = last, len(transitions)
            self._new_state({}, 0, depth[state] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._state_after(state, word)

    def seen_before(
        self, words: Sequence[Hashable], window: int, doc_id: int
    ) -> list[bool]:
        """Return, for each run of ``window`` words, whether it occurs in a document before ``doc_id``.

        This computes matching statistics (the length of the longest match ending at each word), but caps the length at
        ``window`` by dropping the oldest word, because a longer match may have first appeared in a later document.
        """
        transitions = self._moves
        link = self._link
        depth = self._depth
        first_document = self._first_document
        seen = []
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                match_length = depth[state]
            state = transitions[state].get(word, 0)
            if match_length < window:
                match_length = match_length + 1 if state else 0
            elif depth[link[state]] >= window:
                state = link[state]
            seen.append(match_length == window and first_document[state] < doc_id)
        return seen[window - 1 :]

    def _state_after(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        transitions = self._moves
        link = self._link
        depth = self._depth
        target = transitions[state][word]
        if depth[target] == depth[state] + 1:
            return target
        clone = len(transitions)
        self._new_state(
            transitions[target].copy(),
            link[target],
            depth[state] + 1,
            self._first_document[target],
        )
        link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    def _new_state(
        self, transitions: dict[Hashable, int], link: int, depth: int, doc_id: int
    ) -> None:
        self._moves.append(transitions)
        self._link.append(link)
        self._depth.append(depth)
        self._first_document.append(doc_id)
