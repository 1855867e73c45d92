"""Generalized suffix automaton that accepts exactly the substrings of a set of sequences (Blumer et al., 1985)."""

from collections.abc import Iterable
from itertools import chain

import numpy as np

from chartloom.llm.arrays import concat_ranges

_SYMBOLS_PER_LANE = 64


class SuffixAutomaton:
    """Suffix automaton built incrementally, with one state per class of substrings that share their end positions.

    State 0 is the empty string. For each state, ``moves`` holds the transitions by symbol, ``lengths`` the length of
    its longest substring, and ``links`` its suffix link: the state of the longest suffix in a different class.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [-1]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _add_state(self, transitions: dict[int, int], length: int, link: int) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._isolate(state, symbol)
        new_state = self._add_state({}, self.lengths[state] + 1, 0)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._isolate(state, symbol)
        return new_state

    def _isolate(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning one if needed."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.lengths[state] + 1, self.links[target]
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone


class FlatAutomaton:
    """A built suffix automaton packed into four arrays for vectorized matching of many sequences."""

    def __init__(self, automaton: SuffixAutomaton) -> None:
        transitions = automaton.moves
        states = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        edges = states << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        # Append a sentinel edge that never matches, so lookups need no bounds check.
        self.edges = np.append(edges[order], np.iinfo(np.int64).max)
        self.targets = targets[order]
        self.lengths = np.array(automaton.lengths, np.int32)
        self.links = np.array(automaton.links, np.int32)

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each symbol of the given sequences.

        Matches are capped at ``max_length``, so each sequence can be split into independent, overlapping lanes.
        """
        states, lengths = np.zeros((2, len(symbols)), np.int32)
        lane_counts = -(-(ends - starts) // _SYMBOLS_PER_LANE)
        start = np.repeat(starts, lane_counts) + _SYMBOLS_PER_LANE * concat_ranges(
            0, lane_counts
        )
        pos = np.maximum(start - max_length + 1, np.repeat(starts, lane_counts))
        end = np.minimum(start + _SYMBOLS_PER_LANE, np.repeat(ends, lane_counts))
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            self._step(state, length, symbols[pos], max_length)
            in_lane, active = pos >= start, pos + 1 < end
            states[pos[in_lane]], lengths[pos[in_lane]] = (
                state[in_lane],
                length[in_lane],
            )
            pos, start, end, state, length = (
                values[active] for values in (pos + 1, start, end, state, length)
            )
        return states, lengths

    def _step(
        self, state: np.ndarray, length: np.ndarray, symbol: np.ndarray, max_length: int
    ) -> None:
        """Advance every lane in place, falling back along suffix links until its symbol has an edge."""
        lanes = np.arange(len(state))
        while len(lanes):
            edge_keys = state[lanes] << 32 | symbol[lanes]
            edge_index = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges[edge_index] == edge_keys
            advanced = lanes[has_edge]
            lanes = lanes[~has_edge & (state[lanes] > 0)]
            state[advanced], length[advanced] = (
                self.targets[edge_index[has_edge]],
                length[advanced] + 1,
            )
            state[lanes] = self.links[state[lanes]]
            length[lanes] = self.lengths[state[lanes]]
        too_long = np.flatnonzero(length > max_length)
        link = self.links[state[too_long]]
        state[too_long], length[too_long] = (
            np.where(self.lengths[link] >= max_length, link, state[too_long]),
            max_length,
        )
