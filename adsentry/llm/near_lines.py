"""Near-duplicate lines across documents: MinHash over character shingles, hashed a block of lines at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.linking import alike_in_block, block_pairs, link_groups, shared_buckets, with_texts
from adsentry.llm.tables import stored, unused_name
from adsentry.llm.words import distinct, mix, text_blocks

SHINGLE_CHARS = 8
SIMILARITY = 0.8
#: A pair at similarity 0.8 agrees in at least one of 8 bands of 3 minima with probability 0.997.
BANDS, MINIMA = 8, 3
#: Shingles are told apart by this many bits of their hashes; the line's number in its block stands above them.
HASH_BITS = np.uint64(44)
_HASH = (np.uint64(1) << HASH_BITS) - np.uint64(1)
#: Bytes of lines worked on at once: their hashes should fit into a processor's cache.
BLOCK_BYTES = 1 << 18
#: Pairs of lines compared at once.
PAIRS_AT_ONCE = 250
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = [(step, np.uint64(pow(int(_BASE), step, 1 << 64))) for step in (1, 2, 4)]
#: Stands for what a short line lacks; above all code points.
_NO_CHARACTER = np.uint64(1 << 21)


def _shingles(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys, line number and hash, of all runs of 8 characters of each line of a block.

    A shorter line has one shingle, itself. No line is empty.
    """
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    first = bounds if len(chars) == len(data) else np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
    size = np.diff(first)
    # runs of 2, 4 and 8 characters, each from two of half the length
    runs = np.zeros(len(chars) + SHINGLE_CHARS - 1, dtype=np.uint64)
    runs[: len(chars)] = chars
    for step, factor in _FACTORS:
        longer = runs[:-step] * factor
        longer += runs[step:]
        runs = longer
    short = np.flatnonzero(size < SHINGLE_CHARS)
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(SHINGLE_CHARS):
        inside = k < size[short]
        whole = whole * _BASE + np.where(inside, chars[np.where(inside, first[short] + k, 0)], _NO_CHARACTER)
    runs[first[short]] = whole
    keys = mix(runs)
    keys &= _HASH
    keys |= np.repeat(np.arange(len(size), dtype=np.uint64) << HASH_BITS, size)
    in_line = np.ones(len(keys), dtype=bool)
    for k in range(1, SHINGLE_CHARS):
        in_line[(first[1:] - k)[size > k]] = False
    return keys[in_line]


def _bands(keys: np.ndarray, lines: int) -> np.ndarray:
    """One hash for each line and band: of the smallest shingle hashes from the band's share of the hash range up.

    One hash function serves all bands. Where a band's share holds too few hashes, its minima go on
    into the next share, and round to the first.
    """
    line = np.arange(lines + 1, dtype=np.uint64) << HASH_BITS
    first = np.searchsorted(keys, line)
    first, size = first[:-1], np.diff(first)
    bands = np.empty((lines, BANDS), dtype=np.uint64)
    for band in range(BANDS):
        share = np.uint64(band * (1 << int(HASH_BITS)) // BANDS)
        low = np.searchsorted(keys, line[:-1] | share) - first
        found = np.full(lines, band + 1, dtype=np.uint64)
        for k in range(MINIMA):
            found = mix(found * np.uint64(31) + (keys[first + (low + k) % size] & _HASH))
        bands[:, band] = found
    return bands.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, bounds in text_blocks(batch.column(1), BLOCK_BYTES):
            keys = distinct(_shingles(data, bounds))
            bands = _bands(keys, to - at)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel()))
            size = pa.array(np.bincount((keys >> HASH_BITS).astype(np.int64)))
            part = batch.slice(at, to - at)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), size, lists], ["id", "text", "size", "bands"])


def _keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose sets of shingles have a Jaccard similarity of 0.8 or more."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
            part = batch.slice(at, PAIRS_AT_ONCE)
            sides = []
            for side, column in enumerate((2, 3)):
                ((_, _, data, bounds),) = text_blocks(part.column(column), block_bytes=1 << 62)
                sides.append(_shingles(data, bounds) << np.uint64(1) | np.uint64(side))
            # a shingle of both lines stands there twice in a row, and only the last bit differs
            found = distinct(np.concatenate(sides))
            both = found[1:][(found[1:] ^ found[:-1]) == 1]
            total, shared = (np.bincount((keys >> (HASH_BITS + np.uint64(1))).astype(np.int64), minlength=part.num_rows)
                             for keys in (found, both))
            alike = shared >= SIMILARITY * (total - shared) - 1e-9
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(alike))


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = text_blocks(texts, BLOCK_BYTES)
    keys = [distinct(_shingles(data, bounds)) + (np.uint64(at) << HASH_BITS) for at, _, data, bounds in blocks]
    found = np.concatenate(keys)
    return (found >> HASH_BITS).astype(np.int64), found & _HASH, np.ones(len(found))


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.lower(F.trim("line"))).filter("line != ''").withColumn("id", F.xxhash64("line"))


def near_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Per line of `docs` (doc_id, text) that isn't blank: doc_id, line_no from 0, class_id and kept.

    Lines are compared in lower case without surrounding spaces. Equal lines form one class;
    different ones are linked where the Jaccard similarity of their sets of 8-character shingles is
    0.8 or more, and links chain. `kept` marks the first line of each class by doc_id and
    line_no. Lines of repeated rows share their places, so they are kept or dropped together. A null
    text has no lines.
    """
    job = "near_lines"
    lines = _lines(docs)
    # equal lines are signed once, and only texts are stored: sets of shingles take many times their space
    signed = stored(lines.select("id", "line").distinct().mapInArrow(_sign, "id long, text string, size long, bands array<long>"), job)
    buckets = shared_buckets(signed.select("id", F.explode("bands").alias("bucket")), job)
    texts = stored(signed.drop("bands").join(buckets.select("id").distinct(), "id", "left_semi"), job)

    def similar(pairs: DataFrame) -> DataFrame:
        # sets whose sizes differ by more can't reach the similarity, whatever they share
        near = with_texts(pairs, texts).filter(F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b") - 1e-9)
        return near.select("a", "b", "text_a", "text_b").mapInArrow(_keep_similar, "a long, b long")

    def similar_in_blocks(members: DataFrame, large: DataFrame) -> DataFrame:
        return block_pairs(members, large, texts.drop("size")).groupBy("bucket", "i", "j").applyInArrow(
            alike_in_block(_occurrences, SIMILARITY), "a long, b long")

    roots = link_groups(buckets, similar, similar_in_blocks, job)
    placed = lines.select("doc_id", "line_no", "id").join(roots, F.col("id") == F.col("node"), "left").select(
        "doc_id", "line_no", F.coalesce("root", "id").alias("class_id"))
    placed = stored(placed, job)
    first = placed.groupBy("class_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return placed.join(first, "class_id").select(
        "doc_id", "line_no", "class_id", F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"))


def drop_lines(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """`docs`, all columns, with the lines that `near_duplicate_lines` doesn't keep taken out of the text."""
    doc, places = unused_name(docs, "doc"), unused_name(docs, "places")
    dropped = verdicts.filter("not kept").groupBy(F.col("doc_id").alias(doc)).agg(
        F.collect_set("line_no").alias(places))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(rest).alias("text")
    return docs.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col(doc)), "left").select(
        *[text if c == "text" else docs[c] for c in docs.columns])


def near_line_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every line of the documents."""
    return near_duplicate_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
