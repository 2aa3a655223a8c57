"""A minimal perfect hash function over a fixed set of integers, in about three bits a key."""

from __future__ import annotations

import numpy as np

from adsentry.llm.words import mix

#: Bits of a level for each key that it gets.
SPREAD = 1.6


class PerfectHash:
    """Numbers n distinct integers from 0 to n - 1, without storing them (Limasset et al., 2017).

    Every level is a bit array. A key that has a bit to itself stays there; keys that meet go on to
    the next level. A key's number is the rank of its bit over all levels. An integer that isn't one of the
    keys gets any number, so callers compare the key stored under it.
    """

    def __init__(self, keys: np.ndarray):
        left = np.asarray(keys).astype(np.uint64)
        self.size = len(left)
        levels, self.sizes = [], []
        while len(left):
            size = (int(len(left) * SPREAD) // 64 + 1) * 64
            at = self._place(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            left = left[~alone[at]]
        self.bits = np.concatenate([*levels, np.zeros(1, np.uint64)])
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)[:-1]])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys = np.asarray(keys).astype(np.uint64)
        out = np.zeros(len(keys), dtype=np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = self._place(keys[left], level, size) + base
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.ranks[at >> 6] + below)[found]
            left, base = left[~found], base + size
        return out
