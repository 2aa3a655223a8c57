"""Removal of passages that stand in the corpus more than once, whatever surrounds them.

A window is a run of `WINDOW_WORDS` words. Each window has an anchor, the run of `ANCHOR_WORDS` words with
the smallest hash in it, so equal windows have equal anchors wherever they stand. Neighbouring windows with one
anchor form a stretch. Stretches whose anchor occurs once can't repeat; the others are dealt by anchor
to shards. A shard indexes its distinct stretches in a compressed FM-index and streams them through it:
backward search gives, for an end of a pattern, the longest match that the shard holds twice, and so all
windows that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.fm_index import FMIndex
from adsentry.llm.tables import in_cells, stored
from adsentry.llm.words import WordBlock, mix, word_blocks

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Distinct stretches in a shard, on average. An anchor with more of them is counted window by window instead.
SHARD_STRETCHES = 20_000

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Runs:
    """Hashes of any runs of words of a block, from running sums."""

    def __init__(self, words: np.ndarray):
        up, self.down = _powers(1 << max(16, (len(words) + 1).bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)], dtype=np.uint64))

    def hashes(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.down[start] + np.asarray(size).astype(np.uint64))


def _stretches(block: WordBlock) -> tuple[np.ndarray, ...]:
    """Of each stretch of a block: its text, first word in the text, windows, anchor and the hash of all its words."""
    words, empty = block.hashes, np.zeros(0, dtype=np.int64)
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    if len(words) < WINDOW_WORDS:
        return empty, empty, empty, empty, empty
    runs = Runs(words)
    grams = runs.hashes(np.arange(len(words) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    # order by hash, then by place, so that of equal anchors in a window the first one counts
    bits = np.uint64(len(grams).bit_length())
    least = (mix(grams) >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    windows = np.maximum(block.counts - WINDOW_WORDS + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(text)) + np.repeat(block.first[:-1] - (np.cumsum(windows) - windows), windows)
    anchor = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    size = np.diff(np.append(opens, len(at)))
    start = at[opens]
    return (text[opens], start - block.first[text[opens]], size, grams[anchor[opens]].view(np.int64),
            runs.hashes(start, size + WINDOW_WORDS - 1).view(np.int64))


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for at, _, block in word_blocks(batch.column(1)):
            text, start, size, anchor, content = _stretches(block)
            yield pa.record_batch({"key": keys[at + text], "start": start.astype(np.int32), "windows": size.astype(np.int32),
                                   "anchor": anchor, "content": content})


def _stretch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the listed stretches of each text."""
    for batch in batches:
        lists = batch.column(1)
        first, places = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
        start, windows, *rest = places.flatten()
        start, windows = start.to_numpy(), windows.to_numpy()
        for at, to, block in word_blocks(batch.column(0)):
            low, high = first[at], first[to]
            begin = start[low:high] + np.repeat(block.first[:-1], np.diff(first[at : to + 1]))
            end = begin + windows[low:high] + WINDOW_WORDS - 1
            words = [block.hashes[i:j].tobytes() for i, j in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([*(x.slice(low, high - low) for x in rest), pa.array(words, pa.binary())],
                                             ["anchor", "content", "copies", "words"])


def _repeats(index: FMIndex, several: np.ndarray, text: np.ndarray, end: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Per pattern end: the first place from `floor` on from which text[place:end + 1] occurs more than once.

    `several` tells of each suffix, in the index's order, whether its stretch stands for several copies.
    """
    out, at = end + 1, end.copy()
    left = np.arange(len(end))
    low, high = index.start(text[at])
    while len(left):
        again = (high - low > 1) | several[np.minimum(low, len(several) - 1)]
        out[left[again]] = at[again]
        go = again & (at > floor[left])
        left, at, low, high = left[go], at[go] - 1, low[go], high[go]
        low, high = index.extend(text[at], low, high)
    return out


def _search_shard(shard: pa.Table) -> pa.Table:
    """(content, first, last): the windows of each stretch of a shard that repeat, as ranges."""
    sizes = np.array([len(x) // 8 for x in shard["words"].to_pylist()])
    words = np.frombuffer(b"".join(shard["words"].to_pylist()), dtype=np.uint64)
    # symbol 0 parts the stretches, so that no match reaches beyond one
    start = np.cumsum(sizes + 1) - sizes
    text = np.zeros(len(words) + len(sizes) + 1, dtype=np.int64)
    inside = np.arange(len(words)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
    text[inside] = np.unique(words, return_inverse=True)[1] + 1
    index = FMIndex(text, 2 * WINDOW_WORDS)
    copies = np.zeros(len(text), dtype=bool)
    copies[inside] = np.repeat(shard["copies"].to_numpy() > 1, sizes)
    several = copies[index.order]
    windows = sizes - WINDOW_WORDS + 1
    offset = np.append(0, np.cumsum(windows))
    change = np.zeros(offset[-1] + 1, dtype=np.int64)
    low, high = np.zeros(len(sizes), dtype=np.int64), windows - 1
    left = np.arange(len(sizes))
    while len(left):
        # from the last open window: all windows back to the start of the match repeat
        floor, last = start[left] + low[left], start[left] + high[left]
        match = _repeats(index, several, text, last + WINDOW_WORDS - 1, floor)
        hit = match <= last
        np.add.at(change, (offset[left] + match - start[left])[hit], 1)
        np.add.at(change, (offset[left] + high[left] + 1)[hit], -1)
        high[left] = np.minimum(match, last) - start[left] - 1
        left = left[low[left] <= high[left]]
        # from the first open window: no window that begins before the match does
        floor = start[left] + low[left]
        match = _repeats(index, several, text, floor + WINDOW_WORDS - 1, floor)
        hit = match == floor
        np.add.at(change, (offset[left] + low[left])[hit], 1)
        np.add.at(change, (offset[left] + low[left] + 1)[hit], -1)
        low[left] = np.where(hit, floor + 1, match) - start[left]
        left = left[low[left] <= high[left]]
    marked = np.append(np.cumsum(change)[:-1] > 0, False)
    own = np.repeat(np.arange(len(sizes)), windows)
    parted = np.append(np.diff(own, prepend=-1) != 0, True)
    begin = np.flatnonzero(marked & (parted | ~np.append(False, marked[:-1])))
    end = np.flatnonzero(marked[:-1] & (parted[1:] | ~marked[1:]))
    stretch = own[begin]
    return pa.table({"content": shard["content"].combine_chunks().take(pa.array(stretch)),
                     "first": (begin - offset[stretch]).astype(np.int32), "last": (end - offset[stretch]).astype(np.int32)})


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, copies, words in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            words = np.frombuffer(words, dtype=np.uint64)
            n = len(words) - WINDOW_WORDS + 1
            yield pa.record_batch({
                "content": np.full(n, content), "copies": np.full(n, copies), "first": np.arange(n, dtype=np.int32),
                "window": Runs(words).hashes(np.arange(n), WINDOW_WORDS).view(np.int64)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, spans): of each distinct text that holds repeated windows, the ranges [from, to) of words they cover.

    `key` is xxhash64 of the text, a null one taken as ''. Every row of `docs` counts as a document.
    """
    job = "repeated_passages"
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.select(key.alias("key"), "text")
    stretches = stored(texts.mapInArrow(
        _find_stretches, "key long, start int, windows int, anchor long, content long"), job)
    anchors = stored(stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"), job)
    # written on its own, the join of two plain tables can be split where one anchor holds much of the text
    repeating = stored(stretches.join(anchors, "anchor", "left_semi"), job)
    shared = stored(repeating.groupBy(
        "anchor", "content", "key", "start", "windows").agg(F.count(F.lit(1)).alias("copies")), job)
    # one place for each distinct stretch, to read its words from
    distinct = stored(shared.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("place")), job)
    places = distinct.groupBy("place.key").agg(F.collect_list(
        F.struct("place.start", "place.windows", "anchor", "content", "copies")).alias("places"))
    bodies = in_cells(texts, "key", distinct.select("place.key"), "key").join(
        distinct.select("place.key"), "key", "left_semi").groupBy("key").agg(F.any_value("text").alias("text"))
    words = stored(bodies.join(places, "key").select("text", "places").mapInArrow(
        _stretch_words, "anchor long, content long, copies long, words binary"), job)

    large = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > SHARD_STRETCHES), job)
    shards = max(1, distinct.count() // SHARD_STRETCHES)
    dealt = words.join(large, "anchor", "left_anti").withColumn("shard", F.pmod("anchor", F.lit(shards)))
    found = dealt.select("shard", "content", "copies", "words").groupBy("shard").applyInArrow(
        _search_shard, "content long, first int, last int")
    # too many surroundings of one anchor for a shard: such windows are told apart by their hashes
    windows = words.join(large, "anchor", "left_semi").select("anchor", "content", "copies", "words").mapInArrow(
        _window_hashes, "content long, copies long, first int, window long")
    again = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1")
    found = found.unionByName(windows.join(again, "window", "left_semi").select("content", "first", F.col("first").alias("last")))
    return shared.select("key", "start", "content").join(found, "content").groupBy("key").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("from"),
        (F.col("start") + F.col("last") + WINDOW_WORDS).alias("to"))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, texts = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            words = raw.split()  # at ASCII white space
            n_words.append(len(words))
            if spans.is_valid:
                end, kept = 0, []
                for a, b in sorted((s["from"], s["to"]) for s in spans.as_py()):
                    kept += words[end:a]
                    end = max(end, b)
                words = kept + words[end:]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, n_removed and the text left, its words joined by single spaces.

    A word goes if any `WINDOW_WORDS` consecutive words that hold it also stand elsewhere, in the same
    text or another. All places of a passage are removed, the first one included. Words are runs of anything
    but ASCII white space and are compared exactly. A null text has no words. Repeated rows are
    documents of their own and so lose all they repeat. No rows in, none out.
    """
    spans = repeated_spans(docs)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the rest of every document."""
    cut = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
