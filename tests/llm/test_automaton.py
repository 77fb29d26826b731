import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storeferry.llm.automaton import ROOT, UNKNOWN, Automaton
from storeferry.llm.words import lengths_to_offsets

PATTERNS = st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), max_size=12)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(PATTERNS, st.integers(0, 200), st.integers(0, 1000))
def test_all_matches_equal_brute_force(patterns, size, seed):
    symbols = np.array(sum(patterns, []), int)
    lengths = np.array([*map(len, patterns)], int)
    automaton = Automaton(symbols, lengths_to_offsets(lengths)[:-1], lengths)
    text = np.random.default_rng(seed).choice([UNKNOWN, *symbols], size)

    for end, state in enumerate(automaton.longest_matches(text), 1):
        matches = []
        while state != ROOT:
            matches.append((automaton.lengths(state), state))
            state = automaton.shorter_matches(state)
        expected = {
            (len(pattern), final_state)
            for pattern, final_state in zip(patterns, automaton.finals)
            if text[:end][-len(pattern) :].tolist() == pattern
        }
        assert matches == sorted(expected, reverse=True)


def test_finds_pattern_across_lane_boundaries():
    pattern = np.arange(1, 8)
    automaton = Automaton(pattern, np.array([0]), np.array([len(pattern)]))
    for offset in range(100):
        states = automaton.longest_matches(
            np.pad(pattern, (offset, 3), constant_values=1)
        )
        assert np.flatnonzero(states != ROOT).tolist() == [offset + len(pattern) - 1]
