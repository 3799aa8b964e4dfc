"""A generalised suffix automaton for matching substrings of multiple token sequences."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.lists import Lists

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over sequences of token IDs, which must be contiguous from 0.

    Each state represents the substrings that share the same end positions. `endings[state]` lists
    these positions as (sequence index, exclusive end offset). `completed[state]` lists the
    sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._edges: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        sequences_by_final_state = defaultdict(list)
        for sequence_id, tokens in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_id, end)))
            if tokens:
                sequences_by_final_state[state].append(sequence_id)
        self.endings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for state, end_position in prefixes:
            for suffix in self._suffixes(state):
                self.endings[suffix].append(end_position)
        self.completed = [
            [
                sequence_id
                for suffix in self._suffixes(state)
                for sequence_id in sequences_by_final_state.get(suffix, ())
            ]
            for state in range(len(self._edges))
        ]

    def matching_statistics(self, texts: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest matching substring ending at each token.

        Unknown tokens are encoded as -1 and reset the automaton to its root, so the loop only
        needs to visit known tokens that follow another known token.
        """
        edges = self._edges
        link = self._link
        longest = self._longest
        tokens = texts.values
        root_transitions = np.array(
            [*(state for _, state in sorted(edges[_ROOT].items())), _ROOT]
        )
        is_known = tokens >= 0
        lengths = is_known.astype(np.int64)
        states = root_transitions[tokens]
        positions = np.flatnonzero(
            is_known & np.roll(is_known, 1) & (texts.positions() > 0)
        )
        steps = zip(
            positions.tolist(),
            tokens[positions].tolist(),
            states[positions - 1].tolist(),
        )
        match_lengths = []
        match_states = []
        prev_position = -1
        for position, token, start_state in steps:
            if position != prev_position + 1:
                state, length = start_state, 1
            while token not in edges[state]:
                state = link[state]
                length = longest[state]
            state, length, prev_position = edges[state][token], length + 1, position
            match_lengths.append(length)
            match_states.append(state)
        lengths[positions], states[positions] = match_lengths, match_states
        return lengths, states

    def _suffixes(self, state: int) -> Iterator[int]:
        while state >= _ROOT:
            yield state
            state = self._link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._edges[last]:
            return self._split(last, token)
        state = self._add_state(self._longest[last] + 1, _ROOT, {})
        for suffix in self._suffixes(last):
            if token in self._edges[suffix]:
                self._link[state] = self._split(suffix, token)
                break
            self._edges[suffix][token] = state
        return state

    def _split(self, source: int, token: int) -> int:
        """Return the state whose longest substring is `source`'s plus `token`, cloning if needed."""
        target = self._edges[source][token]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._edges[target]))
        self._link[target] = clone
        for suffix in self._suffixes(source):
            if self._edges[suffix].get(token) != target:
                break
            self._edges[suffix][token] = clone
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, edges: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._edges.append(edges)
        return len(self._edges) - 1
