"""A compressed full-text index over sequences of integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit array with running counts for each bit of a symbol."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.depth = max(1, int(symbols - 1).bit_length())
        self.levels = []
        for level in reversed(range(self.depth)):
            ones = (sequence >> level & 1).astype(bool)
            bits = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
            self.levels.append((level, bits, ranks, len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        # where each symbol's occurrences begin in the order of the last level
        self.base = self._place(np.arange(symbols), np.zeros(symbols, dtype=np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, ranks, zeros in self.levels:
            word = at >> 6
            ones = ranks[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        return self._place(symbol, at) - self.base[symbol]


class FMIndex:
    """Counts occurrences of patterns of up to `depth` symbols by backward search.

    `text` holds symbols from 0 up. Suffixes are sorted by their first `depth` symbols, which is
    all that patterns of that length need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n, symbols = len(text), int(text.max()) + 1
        rank, length = text.astype(np.int64), 1
        order = np.argsort(rank)
        while length < depth:
            after = np.append(rank[length:] + 1, np.zeros(min(length, n), dtype=np.int64))[:n]
            key = rank * (n + symbols + 1) + after
            order = np.argsort(key)
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            length *= 2
            if rank[order[-1]] == n - 1:
                break
        self.order = order
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=symbols)))
        self.matrix = WaveletMatrix(text[order - 1], symbols)

    def start(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol, as bounds in the sorted order."""
        return self.first[symbol], self.first[symbol + 1]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol followed by the pattern of the bounds."""
        both = self.matrix.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return self.first[symbol] + both[: len(symbol)], self.first[symbol] + both[len(symbol) :]
