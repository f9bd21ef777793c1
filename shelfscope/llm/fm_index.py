"""A full-text index over a sequence of word numbers: suffix order, wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each 0 ends a text: no comparison goes beyond it, so the rounds grow with
    the logarithm of the longest text, not of the whole sequence.
    """
    n = symbols.size
    ends = symbols == 0
    rank = symbols.astype(np.int64) + np.count_nonzero(ends)
    rank[ends] = np.arange(np.count_nonzero(ends))
    order = np.argsort(rank, kind="stable")
    step = 1
    while True:
        ranked = rank[order]
        fresh = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])]) if n else ranked
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if not n or fresh[-1] == n - 1:
            return order
        second = np.zeros(n, np.int64)
        second[:n - step] = rank[step:] + 1
        rank = rank * (n + 1) + second
        order = np.argsort(rank, kind="stable")
        step *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, over one bit plane for each bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        current = symbols
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (current >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), ones.size - int(ones.sum())))
            current = np.concatenate([current[~ones], current[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of each of ``symbols`` before the matching position in ``ends``."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FmIndex:
    """Finds every occurrence of many phrases at once in a sequence of texts.

    ``symbols`` holds word numbers from 1; every text ends with a 0. Text
    positions are kept for every ``sampling``-th suffix and for text starts.
    """

    def __init__(self, symbols: np.ndarray, largest: int, sampling: int = 16) -> None:
        order = suffix_order(symbols)
        self.size = symbols.size
        self.before = symbols[order - 1]
        self.ranks = WaveletRanks(self.before, largest)
        counts = np.bincount(symbols, minlength=largest + 2)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.position = np.where((order % sampling == 0) | (self.before == 0), order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the range of suffixes that start with each phrase (rows, padded with 0)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            words = phrases[live, lengths[live] - back]
            low[live] = self.first[words] + self.ranks.rank(words, low[live])
            high[live] = self.first[words] + self.ranks.rank(words, high[live])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text position of each suffix in the ranges, and the number of its range."""
        sizes = high - low
        owner = np.repeat(np.arange(low.size), sizes)
        row = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        found, steps = np.full(row.size, -1, np.int64), np.zeros(row.size, np.int64)
        open_rows = np.arange(row.size)
        while open_rows.size:
            position = self.position[row[open_rows]]
            known = position >= 0
            found[open_rows[known]] = position[known] + steps[open_rows[known]]
            open_rows = open_rows[~known]
            words = self.before[row[open_rows]]
            row[open_rows] = self.first[words] + self.ranks.rank(words, row[open_rows])
            steps[open_rows] += 1
        return found, owner
