"""A word-level Aho-Corasick automaton stored in three flat arrays.

Overlapping n-grams share few prefixes, so their trie is many times larger than the source text.
Using one 16-byte state per word instead of per character fits an entire benchmark suite into one
automaton, so the corpus only needs to be scanned once.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

ROOT = 0
# Token id for out-of-vocabulary words (those in no pattern). It always transitions to the root.
UNKNOWN = 0

_LANE_DEPTHS = 6


class Automaton:
    """Multi-pattern matcher over sequences of token ids.

    Each pattern is a non-empty slice ``token_ids[offset : offset + length]``, with ids starting
    at 1. States are numbered breadth-first, which keeps the trie's edges sorted: edge ``n`` leads
    to state ``n``. ``finals`` holds each pattern's final state; identical patterns share a state.
    """

    def __init__(self, token_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray):
        self._alphabet = np.int64(token_ids.max(initial=UNKNOWN)) + 1
        self._depth = int(lengths.max(initial=1))
        self.finals = np.full(len(offsets), ROOT, np.int32)
        self._edges = np.zeros(lengths.sum() + 1, np.int64)
        self._level_ends = [ROOT + 1]
        for depth in range(self._depth):
            active = lengths > depth
            start = self._level_ends[-1]
            edges = (
                self.finals[active] * self._alphabet
                + token_ids[offsets[active] + depth]
            )
            edges, edge_indices = np.unique(edges, return_inverse=True)
            self._edges[start:][: len(edges)], self.finals[active] = (
                edges,
                start + edge_indices,
            )
            self._level_ends.append(start + len(edges))
        self._edges = self._edges[: self._level_ends[-1]]
        self._link_suffixes()

    def longest_matches(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the final state of the longest pattern ending at each token, or ``ROOT`` if none.

        A state depends on at most as many tokens as the longest pattern. The input can therefore
        be split into lanes that overlap enough to provide this context, and all lanes are advanced
        together in vectorized steps.
        """
        overlap = self._depth - 1
        width = _LANE_DEPTHS * self._depth
        num_lanes = -(-len(token_ids) // width)
        padded = np.pad(
            token_ids,
            (overlap, num_lanes * width - len(token_ids)),
            constant_values=UNKNOWN,
        )
        states = np.full((1 + overlap + width, num_lanes), ROOT, np.int32)
        for step in range(overlap + width):
            states[step + 1] = self._advance(
                states[step], padded[step::width][:num_lanes]
            )
        return self._matches[states[-width:].T.ravel()[: len(token_ids)]]

    def shorter_matches(self, final_states: np.ndarray) -> np.ndarray:
        """Return the final state of each pattern's next-longest suffix match, or ``ROOT``."""
        return self._matches[self._failures[final_states]]

    def lengths(self, states: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._level_ends, states, "right")

    def _link_suffixes(self) -> None:
        """Compute each state's failure link (longest proper suffix) and longest pattern match."""
        self._failures, self._matches = np.full((2, len(self._edges)), ROOT, np.int32)
        self._matches[self.finals] = self.finals
        self._from_root = np.full(self._alphabet, ROOT, np.int32)
        first_level = np.arange(*self._level_ends[:2])
        self._from_root[self._edges[first_level]] = first_level
        for level in (slice(*bounds) for bounds in pairwise(self._level_ends[1:])):
            parents, token_ids = np.divmod(self._edges[level], self._alphabet)
            self._failures[level] = self._advance(self._failures[parents], token_ids)
            direct = self._matches[level]
            inherited = self._matches[self._failures[level]]
            self._matches[level] = np.where(direct == ROOT, inherited, direct)

    def _advance(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return the next states, following failure links until an edge matches each token."""
        next_states = self._from_root[token_ids]
        pending = np.flatnonzero((states != ROOT) & (token_ids != UNKNOWN))
        states = states[pending]
        while len(pending):
            edges = states * self._alphabet + token_ids[pending]
            targets = self._edges.searchsorted(edges)
            has_edge = self._edges.take(targets, mode="clip") == edges
            next_states[pending[has_edge]] = targets[has_edge]
            states = self._failures[states]
            unresolved = ~has_edge & (states != ROOT)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states
