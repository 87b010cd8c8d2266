"""An FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text, the index keeps the suffix's position.
SAMPLE_EVERY = 16


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling. The last element must be unique."""
    _, ranks = np.unique(ranks, return_inverse=True)
    ranks, width = ranks.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(ranks)
        ahead[:-width] = ranks[width:]
        keys = ranks * (len(ranks) + 1) + ahead
        order = np.argsort(keys)
        steps = np.concatenate([[0], np.diff(keys[order]) != 0])
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(steps)
        width *= 2
        if steps.sum() == len(ranks) - 1 or width >= len(ranks):
            return order


class FMIndex:
    """Counts and locates phrases in ``text``, an array of word numbers that ends in 0.

    A 0 separates passages; no phrase may hold one.
    """

    def __init__(self, text: np.ndarray) -> None:
        breaks = text == 0
        order = suffix_order(np.where(breaks, np.cumsum(breaks), text.astype(np.int64) + breaks.sum()))
        last = text[order - 1]
        last[order == 0] = 0
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.kept, self.positions = kept, order[kept]
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.levels = []  # a wavelet tree, level by level: the bit of each symbol, and the zeros before it
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, ones, np.concatenate([[0], np.cumsum(~ones)])))
            last = np.concatenate([last[~ones], last[ones]])

    def _rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transformed text before its end."""
        starts = np.zeros_like(ends)
        for bit, _, zeros in self.levels:
            high = (symbols >> bit & 1).astype(bool)
            starts, ends = (np.where(high, zeros[-1] + x - zeros[x], zeros[x]) for x in (starts, ends))
        return ends - starts

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase, a row of ``phrases``; empty if it doesn't occur."""
        known = phrases.max(1, initial=0) < len(self.first) - 1
        low, high = np.zeros(len(phrases), np.int64), np.where(known, self.first[-1], 0)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero(high > low)
            symbols = phrases[live, column]
            low[live] = self.first[symbols] + self._rank(symbols, low[live])
            high[live] = self.first[symbols] + self._rank(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of ``rows`` start: step back to the nearest kept position."""
        rows, steps, found = rows.copy(), np.zeros_like(rows), np.full_like(rows, -1)
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            done = self.kept[at]
            found[open_[done]] = self.positions[self.kept_before[at[done]]] + steps[open_[done]]
            open_, at = open_[~done], at[~done]
            symbols, starts, ends = np.zeros_like(at), np.zeros_like(at), at
            for bit, ones, zeros in self.levels:
                high = ones[ends]
                symbols |= high.astype(np.int64) << bit
                starts, ends = (np.where(high, zeros[-1] + x - zeros[x], zeros[x]) for x in (starts, ends))
            rows[open_] = self.first[symbols] + ends - starts
            steps[open_] += 1
        return found
