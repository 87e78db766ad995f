"""Vectorized sequence matching over a batch, such as terms in text or n-grams in token lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Matches(NamedTuple):
    """Matched spans of symbols, shortest first, each with the index of the sequence it matches."""

    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray

    def where(self, selector: np.ndarray) -> Matches:
        return Matches(
            self.starts[selector], self.ends[selector], self.entries[selector]
        )


def _step(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (states << 32) + symbols


class SequenceIndex:
    """A trie over integer symbols, stored as one hash table per depth.

    All start positions advance together, so the search loop runs once per symbol of the longest
    match, regardless of batch size.
    """

    def __init__(self, offsets: np.ndarray, symbols: np.ndarray):
        """Index the distinct sequences `symbols[offsets[i]:offsets[i + 1]]`."""
        lengths = np.diff(offsets)
        entries = np.flatnonzero(lengths)
        states = np.zeros(len(entries), np.int64)
        self._levels: list[tuple[pd.Index, np.ndarray]] = []
        while len(entries):
            depth = len(self._levels)
            states, transitions = pd.factorize(
                _step(states, symbols[offsets[entries] + depth])
            )
            is_terminal = lengths[entries] == depth + 1
            entry_by_state = np.full(len(transitions), -1)
            entry_by_state[states[is_terminal]] = entries[is_terminal]
            self._levels.append((pd.Index(transitions), entry_by_state))
            entries = entries[~is_terminal]
            states = states[~is_terminal]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Matches:
        """Find all matches, including overlaps, that begin at `starts` and end by `limits[start]`."""
        matches = [Matches(starts[:0], starts[:0], starts[:0])]
        states = np.zeros(len(starts), np.int64)
        for depth, (transitions, entry_by_state) in enumerate(self._levels):
            if not len(starts):
                break
            states = transitions.get_indexer(_step(states, symbols[starts + depth]))
            active = np.flatnonzero(states >= 0)
            starts, states = starts[active], states[active]
            prefixes = Matches(starts, starts + depth + 1, entry_by_state[states])
            matches.append(prefixes.where(np.flatnonzero(prefixes.entries >= 0)))
            can_extend = prefixes.ends < limits[starts]
            starts = starts[can_extend]
            states = states[can_extend]
        return Matches(*map(np.concatenate, zip(*matches)))
