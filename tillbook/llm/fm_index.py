"""An FM-index over a sequence of numbered symbols, queried for many phrases at once.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet matrix, whose
ranks drive the backward search, and every ``SAMPLE``-th suffix position, from which
occurrences are located. Queries are vectorised over all phrases.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    span = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - span)] = rank[span:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[0] = 0
        new[1:] = key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(new)
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        span *= 2


class BitRanks:
    """A bitmap that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """A sequence of symbols that counts, for any symbol, its occurrences before a position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        symbols = symbols.copy()
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1 != 0
            self.levels.append((bit, int((~ones).sum()), BitRanks(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        """For each position, how often ``symbol`` occurs before it."""
        at = [np.zeros_like(symbol), *positions]
        for bit, zeros, ranks in self.levels:
            one = (symbol >> bit) & 1 != 0
            ranked = [ranks.rank(x) for x in at]
            at = [np.where(one, zeros + r, x - r) for x, r in zip(at, ranked, strict=True)]
        return [x - at[0] for x in at[1:]]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before."""
        symbol, first = np.zeros_like(at), np.zeros_like(at)
        for bit, zeros, ranks in self.levels:
            one = ranks.get(at)
            symbol |= one.astype(np.int64) << bit
            at, first = (
                np.where(one, zeros + r, x - r) for x, r in ((at, ranks.rank(at)), (first, ranks.rank(first)))
            )
        return symbol, at - first


class FMIndex:
    """``symbols`` are 1 and above."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.transform = WaveletMatrix(text[order - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        kept = order % SAMPLE == 0
        self.sampled = BitRanks(kept)
        self.samples = order[kept]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the range of suffixes that begin with each phrase. Row ``i`` of
        ``phrases`` holds ``lengths[i]`` symbols, from the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        alive = np.arange(len(phrases))
        for k in reversed(range(phrases.shape[1])):
            used = alive[lengths[alive] > k]
            symbol = phrases[used, k]
            lo, hi = self.transform.rank(symbol, low[used], high[used])
            low[used], high[used] = self.smaller[symbol] + lo, self.smaller[symbol] + hi
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text to the next sampled one."""
        found = np.zeros(len(rows), np.int64)
        open_, at, steps = np.arange(len(rows)), rows, 0
        while len(open_):
            hit = self.sampled.get(at)
            found[open_[hit]] = self.samples[self.sampled.rank(at[hit])] + steps
            open_, at = open_[~hit], at[~hit]
            symbol, rank = self.transform.symbol_and_rank(at)
            at, steps = self.smaller[symbol] + rank, steps + 1
        return found
