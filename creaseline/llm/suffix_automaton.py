"""Generalised suffix automaton (Blumer et al., 1985) for multi-sequence substring matching."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton in which each state represents the substrings with the same set of end positions.

    `ends[state]` lists those positions as (sequence index, exclusive end offset). `wholes[state]`
    lists the complete sequences that are a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        prefixes, seqs_by_final_state = [], {}
        for seq_idx, sequence in enumerate(sequences):
            state = 0
            for offset, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                prefixes.append((state, seq_idx, offset))
            seqs_by_final_state.setdefault(state, []).append(seq_idx)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, seq_idx, offset in prefixes:
            for suffix in self._suffixes(state):
                self.ends[suffix].append((seq_idx, offset))
        self.wholes = [
            [
                seq_idx
                for suffix in self._suffixes(state)
                for seq_idx in seqs_by_final_state.get(suffix, ())
            ]
            for state in range(len(self._moves))
        ]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._length[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _suffixes(self, state: int) -> Iterator[int]:
        while state > 0:
            yield state
            state = self._link[state]

    def _add_state(
        self, length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._split(state, token)
        new_state = self._add_state(self._length[state] + 1, {}, 0)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, token)
        return new_state

    def _split(self, source: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of `source` plus `token`."""
        target = self._moves[source][token]
        length = self._length[source] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(length, dict(self._moves[target]), self._link[target])
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(token) == target:
            self._moves[source][token] = clone
            source = self._link[source]
        return clone
