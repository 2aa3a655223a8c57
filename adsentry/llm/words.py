"""Vectorised hashing of the words of many texts, for use inside Arrow-batched tasks.

A `WordBlock` holds the texts of a few documents as one byte buffer with the bounds and a
64-bit hash of every word. Words are runs of anything but ASCII white space. Hashes depend
on the word's bytes alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on unsigned 64-bit integers)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Hashes are told apart ten times faster by sorting than by `np.unique`."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end) of `data`, equal for equal contents."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class WordBlock:
    """Words of consecutive texts: `starts`, `ends` (bytes), `hashes`, and `first[i]:first[i + 1]` the words of text i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data = _ASCII_LOWER[data] if lower else data
        self.bounds = bounds
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~SPACE[data]
        change = np.diff(inside)
        begins = change == 1
        # a text's end also ends its last word, even where the next text starts with a word
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        joined = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])
        self.starts = np.sort(np.concatenate([np.flatnonzero(begins), joined]))
        self.ends = np.sort(np.concatenate([np.flatnonzero(change == -1), joined]))
        self.hashes = range_hashes(self.data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words within a text, and the bounds of each text's runs.

        A text of fewer words (but at least one) has one shingle: all of its words.
        """
        counts = self.counts
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], n)
        last = np.repeat(self.first[1:], n)
        out = np.zeros(len(at), dtype=np.uint64)
        padded = np.concatenate([self.hashes, np.zeros(size, dtype=np.uint64)])
        for k in range(size):
            out = out * np.uint64(0x2545F4914F6CDD1D) + np.where(at + k < last, padded[at + k], np.uint64(0))
        return mix(out), first


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into (from, to, bytes, bounds) blocks; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, WordBlock]]:
    for at, to, data, bounds in text_blocks(texts, block_bytes):
        yield at, to, WordBlock(data, bounds, lower)
