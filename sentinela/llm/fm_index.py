"""An FM-index over sequences of small integers, searched many phrases at a time.

The sequences are stored one after another, each closed by a 0 of its own.
Ranks in the transformed text come from a wavelet matrix (one bit vector with
running counts per bit of the symbols); suffix positions are kept for every
``SAMPLE``-th symbol and for each sequence's start, and the others are found
by stepping back to the nearest kept one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order. Zeros compare by position, so no
    comparison runs past the end of a sequence."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        ahead = np.full(n, -1, np.int64)
        ahead[: max(n - step, 0)] = rank[step:]
        key = rank * (max(int(rank.max()), n) + 2) + ahead + 1
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        fresh = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1])))
        if not n or fresh[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        step *= 2


class FMIndex:
    def __init__(self, text: np.ndarray):
        """``text``: non-negative integers, the last one 0."""
        order = suffix_order(text)
        self.before = text[order - 1]  # the symbol in front of each suffix
        size = int(text.max(initial=0)) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.bits = max(1, int(size - 1).bit_length())
        self.levels, self.zeros = [], []
        symbols = self.before
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append(np.concatenate(([0], np.cumsum(ones))).astype(np.int32))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))
        kept = (order % SAMPLE == 0) | (self.before == 0)
        self.kept = kept
        self.slot = np.cumsum(kept) - 1
        self.positions = order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in front of the suffixes before ``row``."""
        start, at = np.zeros_like(row), row
        for bit, ones, zeros in zip(range(self.bits - 1, -1, -1), self.levels, self.zeros, strict=True):
            high = (symbol >> bit) & 1 == 1
            start = np.where(high, zeros + ones[start], start - ones[start])
            at = np.where(high, zeros + ones[at], at - ones[at])
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the range of suffixes that begin with each phrase
        (a row of symbols, filled up with zeros at its end)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        high[lengths == 0] = 0
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > k) & (low < high))
            symbol = phrases[live, k].astype(np.int64)
            known = symbol < len(self.first) - 1
            high[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walk = np.flatnonzero(~self.kept[rows])
        while len(walk):
            symbol = self.before[rows[walk]].astype(np.int64)
            rows[walk] = self.first[symbol] + self.rank(symbol, rows[walk])
            steps[walk] += 1
            walk = walk[~self.kept[rows[walk]]]
        return self.positions[self.slot[rows]] + steps
