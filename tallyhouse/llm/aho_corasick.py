"""Aho-Corasick automaton (Aho and Corasick, 1975) over integer symbols, stored in flat arrays at 16 bytes per state.

States are numbered by depth, then by parent and symbol, so the sorted edge array fully represents the trie.
The current state depends only on the last N symbols, where N is the maximum pattern length. The input can therefore
be split into chunks (lanes) that overlap by N - 1 symbols and are scanned together in vectorized steps.
"""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

ROOT_STATE = 0
# Sentinel for symbols that do not appear in any pattern.
UNKNOWN_SYMBOL = -1
# Lane width as a multiple of the maximum pattern length.
LANE_PATTERNS = 4


class Automaton:
    """Matcher for the patterns `symbols[start : start + length]`. `finals` holds each pattern's accepting state."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._edges, self._levels, self.finals = _build_trie(symbols, starts, lengths)
        self._longest = int(lengths.max(initial=1))
        # Failure links (longest proper suffix in the trie) and output links (longest suffix that is a pattern).
        self._failure, self._output = np.zeros((2, len(self._edges)), np.int32)
        self._output[self.finals] = self.finals
        for start, end in pairwise(self._levels[2:]):
            edges = self._edges[start:end]
            output = self._output[start:end]
            failure = self._failure[start:end] = self._step(
                self._failure[edges >> 32], edges & 0xFFFFFFFF
            )
            np.copyto(output, self._output[failure], where=output == ROOT_STATE)

    def depths(self, states: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._levels, states, "right") - 1

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and accepting state of every match, sorted by position."""
        positions = [np.arange(len(symbols))]
        states = [self._output[self._walk(symbols)]]
        while len(active := np.flatnonzero(states[-1])):
            positions.append(positions[-1][active])
            states.append(self._output[self._failure[states[-1][active]]])
        positions = np.concatenate(positions)
        states = np.concatenate(states)
        match_indices = np.flatnonzero(states)
        match_indices = match_indices[
            np.argsort(positions[match_indices], kind="stable")
        ]
        return positions[match_indices], states[match_indices]

    def _walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state reached after each input symbol."""
        overlap = self._longest - 1
        lane_width = LANE_PATTERNS * self._longest
        num_lanes = len(symbols) // lane_width + 1
        padded = np.pad(
            symbols,
            (overlap, num_lanes * lane_width - len(symbols)),
            constant_values=UNKNOWN_SYMBOL,
        )
        state_history = np.empty((overlap + lane_width, num_lanes), np.int32)
        states = np.full(num_lanes, ROOT_STATE)
        for step in range(overlap + lane_width):
            states = state_history[step] = self._step(
                states, padded[step::lane_width][:num_lanes]
            )
        return state_history[overlap:].T.ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, following failure links when no edge matches."""
        next_states = np.full(len(states), ROOT_STATE)
        pending = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            candidates = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states != ROOT_STATE)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states


def _build_trie(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each state's packed (parent, symbol) edge, the level offsets, and each pattern's accepting state."""
    levels = [np.array([-1])]
    states = np.full(len(starts), ROOT_STATE)
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edges, children = np.unique(
            states[active] << 32 | symbols[starts[active] + depth], return_inverse=True
        )
        states[active] = sum(map(len, levels)) + children
        levels.append(edges)
    return (
        np.concatenate(levels),
        lengths_to_offsets([len(edges) for edges in levels]),
        states,
    )
