"""A full-text index over a shard of numbered words, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

from windtally.llm.words import ranges, runs

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes that start there, by prefix doubling."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        keys = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(keys)
        fresh = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Backward search over the runs of known words (numbers above 0) in ``text``.

    The Burrows-Wheeler transform of the runs is held as a wavelet tree, whose
    levels count set bits up to each position.  Every SAMPLE_EVERY-th position of
    a run is kept in the suffix order; others are found by stepping back to one.
    Runs shorter than ``least`` can't hold a phrase and are left out.
    """

    def __init__(self, text: np.ndarray, least: int) -> None:
        starts, ends = runs(text, least)
        self.origin = ranges(starts, ends + 1)  # one separator after each run
        run_offset = self.origin - np.repeat(starts, ends + 1 - starts)
        symbols = np.append(text, 0)[self.origin]
        self.size = len(symbols)
        if not self.size:
            return
        breaks = symbols == 0
        apart = np.where(breaks, np.cumsum(breaks) - 1, symbols + len(starts))  # separators all differ
        order = suffix_order(apart)
        before = symbols[order - 1]
        self.positions = np.where(run_offset[order] % SAMPLE_EVERY == 0, order, -1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.transform, self.levels = before, []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            bits = before >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(bits)]), int(len(bits) - bits.sum())))
            before = np.concatenate([before[bits == 0], before[bits == 1]])

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        low, high = np.zeros_like(rows), rows
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            low = np.where(up, zeros + ones[low], low - ones[low])
            high = np.where(up, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases (rows of word numbers, 0 behind shorter ones): phrase and position in the text."""
        none = np.empty(0, dtype=np.int64)
        if not self.size:
            return none, none
        left = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            step = left[lengths[left] >= back]
            symbols = phrases[step, lengths[step] - back]
            low[step] = self.smaller[symbols] + self.rank(symbols, low[step])
            high[step] = self.smaller[symbols] + self.rank(symbols, high[step])
            left = left[high[left] > low[left]]
        rows, found = ranges(low[left], high[left]), np.repeat(left, high[left] - low[left])
        places, walked = np.full(len(rows), -1), 0
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.positions[rows[open_]]
            places[open_[known >= 0]] = known[known >= 0] + walked
            open_ = open_[known < 0]
            symbols = self.transform[rows[open_]]
            rows[open_] = self.smaller[symbols] + self.rank(symbols, rows[open_])
            walked += 1
        return found, self.origin[places]
