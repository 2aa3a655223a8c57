"""Benchmark items inside documents: size-partitioned MinHash containment search, then an exact check.

Items of few words are looked up exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.words import word_blocks

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Items of up to this many shingles are looked up by the shingles themselves: beside so few, the
#: other shingles of a window would often hold all minima.
FEW_SHINGLES = 8
#: Longer items of up to this many shingles form the smallest size class; each further class doubles it.
SMALLEST_CLASS = 16
#: An item of the smallest size in its class, 0.8 contained, shares one of 32 minima with probability 0.998.
HASHES = 32
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000

_MASKS = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2)


class ItemIndex:
    """Items by size class, with their MinHash minima, and the exact check against a document."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None]):
        self.items: list[tuple[int | None, np.ndarray]] = []
        for at, to, block in word_blocks(pa.array(texts, pa.string()), lower=True):
            hashes, first = block.shingles(SHINGLE_WORDS)
            self.items += [(item_ids[at + i], np.unique(hashes[first[i] : first[i + 1]]))
                           for i in np.flatnonzero(block.counts >= SHINGLE_WORDS)]
        # shorter items than a shingle are looked for as runs of their own length
        self.short = [(item_ids[i], n, h) for i, n, h in _short_items(texts)]
        by_class: dict[int, list[int]] = {}
        few: list[tuple[np.uint64, int]] = []
        for i, (_, hashes) in enumerate(self.items):
            if len(hashes) <= FEW_SHINGLES:
                # a text that lacks all of these lacks too many
                few += [(h, i) for h in hashes[: len(hashes) - int(np.ceil(CONTAINMENT * len(hashes))) + 1]]
                continue
            by_class.setdefault(max(0, int(np.ceil(np.log2(len(hashes) / SMALLEST_CLASS)))), []).append(i)
        few.sort()
        self.few = np.array([h for h, _ in few], np.uint64), np.array([i for _, i in few], np.int64)
        self.classes = []
        for level, members in sorted(by_class.items()):
            minima = np.array([[(self.items[i][1] ^ m).min() for i in members] for m in _MASKS])
            order = np.argsort(minima, axis=1, kind="stable")
            self.classes.append((level, np.take_along_axis(minima, order, 1), np.array(members)[order]))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float]]:
        """(row, item_id, containment) of each item that a text contains to 0.8 or more."""
        for at, _, block in word_blocks(texts, lower=True):
            hashes, first = block.shingles(SHINGLE_WORDS)
            for row, i in sorted(self._candidates(hashes, first) | self._few_candidates(hashes, first)):
                item_id, wanted = self.items[i]
                share = float(np.isin(wanted, hashes[first[row] : first[row + 1]]).mean())
                if share >= CONTAINMENT:
                    yield at + row, item_id, share
            for n in {n for _, n, _ in self.short}:
                runs, bounds = block.shingles(n)
                for item_id, size, wanted in self.short:
                    if size == n:
                        places = np.flatnonzero(runs == wanted)
                        for row in np.unique(np.searchsorted(bounds, places, side="right") - 1):
                            yield at + int(row), item_id, 1.0

    def _few_candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        wanted, members = self.few
        if not len(wanted):
            return set()
        left = np.searchsorted(wanted, hashes)
        places = np.flatnonzero(wanted[np.minimum(left, len(wanted) - 1)] == hashes)
        rows = np.searchsorted(first, places, side="right") - 1
        ends = np.searchsorted(wanted, hashes[places], side="right")
        return {(int(row), int(i)) for row, at, end in set(zip(rows, left[places], ends)) for i in members[at:end]}

    def _candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        if not len(hashes) or not self.classes:
            return set()
        counts = np.diff(first)
        blocks = -(-counts // SMALLEST_CLASS)
        start = np.concatenate([[0], np.cumsum(blocks)])
        row = np.repeat(np.arange(len(counts)), blocks)
        cuts = first[row] + (np.arange(start[-1]) - start[row]) * SMALLEST_CLASS
        minima = np.stack([np.minimum.reduceat(hashes ^ m, cuts) for m in _MASKS])
        found: set[tuple[int, int]] = set()
        for level, wanted, members in self.classes:
            wide = 1 << level
            spans = -(-blocks // wide)
            begin = np.concatenate([[0], np.cumsum(spans)])
            owner = np.repeat(np.arange(len(counts)), spans)
            at = start[owner] + (np.arange(begin[-1]) - begin[owner]) * wide
            low = np.minimum.reduceat(minima, at, axis=1)
            # windows of two neighbouring spans hold every passage up to one span long
            inner = np.flatnonzero(owner[:-1] == owner[1:])
            low[:, inner] = np.minimum(low[:, inner], low[:, inner + 1])
            for k in range(HASHES):
                left = np.searchsorted(wanted[k], low[k])
                hit = np.flatnonzero(wanted[k][np.minimum(left, wanted.shape[1] - 1)] == low[k])
                for w in hit:
                    j = left[w]
                    while j < wanted.shape[1] and wanted[k][j] == low[k][w]:
                        found.add((int(owner[w]), int(members[k][j])))
                        j += 1
        return found


def _short_items(texts: list[str | None]) -> Iterator[tuple[int, int, np.uint64]]:
    for i, text in enumerate(texts):
        n = len((text or "").encode().split())
        if 0 < n < SHINGLE_WORDS:
            for _, _, block in word_blocks(pa.array([text]), lower=True):
                yield i, n, block.shingles(n)[0][0]


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items (item_id, text), each small enough to send with a task."""
    parts = -(-items.count() // ITEMS_PER_PASS)
    for part in range(parts):
        rows = items.select("item_id", "text").filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield ItemIndex([r[0] for r in rows], [r[1] for r in rows])


def _pairs(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = list(index.find(batch.column(1)))
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array([h[0] for h in hits], pa.int64())),
                "item_id": pa.array([h[1] for h in hits], pa.int64()),
                "containment": pa.array([h[2] for h in hits], pa.float64())})

    return search


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) of every item of which a document holds 0.8 or more.

    Containment is the share of the item's distinct five-word shingles, ASCII case aside, that
    the document has. An item of fewer than five words counts where its words stand together.
    Texts or items without words match nothing; repeated rows match each on their own.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    source = docs.select(F.col("doc_id").cast("long"), "text")
    for index in item_indexes(items):
        found = found.unionByName(source.mapInArrow(_pairs(index), found.schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs`, all columns, without the documents that hold an item; see `contained_items`."""
    at = docs.columns.index("text")

    def clean(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = np.ones(batch.num_rows, dtype=bool)
                good[[row for row, _, _ in index.find(batch.column(at))]] = False
                yield batch.filter(pa.array(good))

        return keep

    for index in item_indexes(items):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
