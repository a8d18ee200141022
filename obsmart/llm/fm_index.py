"""An FM-index over a sequence of word numbers: find and locate many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of a run one is stored with its row.
SAMPLE_RATE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.

    A zero ends a suffix: it sorts before every other symbol and, against another zero,
    by its position. Known ranks are doubled in reach each round, over tied suffixes only.
    """
    n = len(symbols)
    ends = symbols == 0
    first = np.cumsum(np.bincount(symbols)) - np.bincount(symbols)
    rank = first[symbols]
    rank[ends] = np.arange(np.count_nonzero(ends))
    bits = max(1, int(n).bit_length())
    tied = np.flatnonzero(~ends)
    reach = 1
    while len(tied):
        follow = rank[np.minimum(tied + reach, n - 1)]
        if 3 * bits < 64:
            packed = np.sort((rank[tied] << (2 * bits)) | (follow << bits) | tied)
            tied = packed & ((1 << bits) - 1)
            key, group = packed >> bits, packed >> (2 * bits)
            fresh = np.append(True, key[1:] != key[:-1])
        else:
            by = np.lexsort((tied, follow, rank[tied]))
            tied, follow = tied[by], follow[by]
            group = rank[tied]
            fresh = np.append(True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1]))
        at = np.arange(len(tied))
        opens = np.append(True, group[1:] != group[:-1])
        same = np.maximum.accumulate(np.where(fresh, at, 0))
        rank[tied] = group + same - np.maximum.accumulate(np.where(opens, at, 0))
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone]
        reach *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class WaveletMatrix:
    """Counts of any symbol before any row, from one bit of each symbol per level."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            count = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((bit, len(symbols) - int(count[-1]), count))
            up = ones.astype(bool)
            symbols = np.concatenate([symbols[~up], symbols[up]])
        every = np.arange(size)
        self.begin = self._sink(every, np.zeros(size, np.int64))

    def _sink(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, zeros, count in self.levels:
            ones = count[rows]
            rows = np.where((symbols >> bit) & 1, zeros + ones, rows - ones)
        return rows

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often ``symbols[i]`` occurs before row ``rows[i]``."""
        return self._sink(symbols, rows) - self.begin[symbols]


class FMIndex:
    """Index of ``symbols``, where zeros part runs that no phrase reaches across."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        symbols = np.append(symbols, 0)
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.tree = WaveletMatrix(self.before, size)
        self.begin = np.cumsum(np.bincount(symbols, minlength=size)) - np.bincount(symbols, minlength=size)
        # Walking back must meet a stored position before the zero that opens the run.
        stored = (self.before == 0) | (order % SAMPLE_RATE == 0)
        self.stored = np.append(0, np.cumsum(stored))
        self.positions = order[stored]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows whose suffixes start with each phrase.

        ``phrases`` has one row per phrase, filled up behind its ``lengths[i]`` symbols.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((lengths >= back) & (low < high))
            if len(going) == 0:
                break
            symbol = phrases[going, lengths[going] - back]
            low[going] = self.begin[symbol] + self.tree.rank(symbol, low[going])
            high[going] = self.begin[symbol] + self.tree.rank(symbol, high[going])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix in each row."""
        found = np.empty(len(rows), np.int64)
        rows, waiting, steps = rows.copy(), np.arange(len(rows)), 0
        while len(waiting):
            known = self.stored[rows + 1] > self.stored[rows]
            found[waiting[known]] = self.positions[self.stored[rows[known]]] + steps
            rows, waiting = rows[~known], waiting[~known]
            symbol = self.before[rows]
            rows = self.begin[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return found
