"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsentry.llm.linking import alike_in_block, block_pairs, link_groups, shared_buckets, with_texts
from adsentry.llm.tables import in_cells, numbered, stored, unused_name, with_marks
from adsentry.llm.words import WordBlock, distinct, mix, word_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 shares at least one of 9 bands of 4 samples with probability 0.99.
BANDS, SAMPLES = 9, 4
#: Cells that document frequencies are counted in. Their error is a fixed share of all documents.
FREQUENCY_CELLS = 1 << 16
#: Shingles in fewer than this share of documents all have the greatest weight.
RARE_SHARE = 0.05

_LOW44 = np.uint64((1 << 44) - 1)


def _weighted_shingles(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) of a block: the text's number, the shingle's 44-bit hash, and its count."""
    hashes, first = block.shingles(SHINGLE_WORDS)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys, counts = np.unique((text << np.uint64(44)) | (hashes & _LOW44), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & _LOW44, counts


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = np.zeros(FREQUENCY_CELLS, dtype=np.int64)
    for batch in batches:
        for _, _, block in word_blocks(batch.column(0), lower=True):
            text, shingle, _ = _weighted_shingles(block)
            cell = (shingle & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)
            cells += np.bincount(distinct(text * FREQUENCY_CELLS + cell) % FREQUENCY_CELLS, minlength=FREQUENCY_CELLS)
    used = np.flatnonzero(cells)
    yield pa.record_batch({"cell": pa.array(used, pa.int32()), "n": pa.array(cells[used], pa.int64())})


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Log inverse document frequency of each cell of shingles, over all documents; from 1 up."""
    counts = docs.select("text").mapInArrow(_cell_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    share = np.zeros(FREQUENCY_CELLS)
    share[found["cell"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=float) / max(1, docs.count())
    return (1 - np.log(np.clip(share, RARE_SHARE, 1.0))).astype(np.float32)


@lru_cache(maxsize=1)
def _sampling_tables() -> tuple[np.ndarray, ...]:
    """Gamma(2, 1), log Gamma(2, 1) and uniform values to draw from by 16 bits of a hash; odd factors and seeds."""
    draw = np.random.Generator(np.random.PCG64(11))
    n = 1 << 16
    factors = draw.integers(1, 1 << 63, BANDS * SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    seeds = draw.integers(0, 1 << 63, BANDS * SAMPLES, dtype=np.uint64)
    return (draw.gamma(2.0, 1.0, n).astype(np.float32), np.log(draw.gamma(2.0, 1.0, n)).astype(np.float32),
            draw.random(n, dtype=np.float32), factors, seeds)


def _samples(shingle: np.ndarray, log_weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Consistent weighted samples (Ioffe, 2010): one row per hash function, one column per non-empty text."""
    gamma, log_gamma, uniform, factors, seeds = _sampling_tables()
    out = np.empty((len(factors), len(first)), dtype=np.uint64)
    low16, high = np.uint64(0xFFFF), np.uint64(0xFFFFFFFF00000000)
    base = mix(shingle)
    for k, (factor, seed) in enumerate(zip(factors, seeds)):
        x = (base ^ seed) * factor
        x ^= x >> np.uint64(32)
        r = gamma[x & low16]
        beta = uniform[(x >> np.uint64(16)) & low16]
        t = np.floor(log_weight / r + beta)
        log_a = log_gamma[(x >> np.uint64(32)) & low16] - r * (t - beta + 1)
        bits = log_a.view(np.uint32)
        ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)
        label = (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        label = (label + t.astype(np.int64).astype(np.uint64) * np.uint64(2654435761)) & ~high
        out[k] = np.minimum.reduceat(ordered | label, first)
    return out


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: doc_id, a digest of its words (null if it has none) and one hash per band."""
    log_weights = np.log(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, block in word_blocks(batch.column(1), lower=True):
                text, shingle, counts = _weighted_shingles(block)
                filled, first = np.unique(text, return_index=True)
                digests: list[bytes | None] = [None] * (to - at)
                bands = np.zeros((to - at, BANDS), dtype=np.int64)
                if len(filled):
                    weight = np.log(counts).astype(np.float32) + log_weights[
                        (shingle & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)]
                    drawn = _samples(shingle, weight, first)
                    for b in range(BANDS):
                        key = np.full(len(filled), b + 1, dtype=np.uint64)
                        for row in drawn[b * SAMPLES : (b + 1) * SAMPLES]:
                            key = mix(key * np.uint64(31) + row)
                        bands[filled, b] = key.view(np.int64)
                    for i in filled:
                        words = block.hashes[block.first[i] : block.first[i + 1]]
                        digests[i] = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
                ids = batch.column(0).slice(at, to - at)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel()))
                yield pa.record_batch({"doc_id": ids, "words": pa.array(digests, pa.binary()), "bands": lists})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, words binary, bands array<long>")


def _keep_similar(weights: np.ndarray):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                keys, sums, mass = [], [], []
                for column in (2, 3):
                    found = []
                    for start, _, block in word_blocks(part.column(column), lower=True, block_bytes=1 << 62):
                        text, shingle, counts = _weighted_shingles(block)
                        w = counts * weights[(shingle & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)].astype(float)
                        found.append((((text + start).astype(np.uint64) << np.uint64(44)) | shingle, w))
                    key, w = found[0]
                    keys.append(key)
                    mass.append(w)
                    sums.append(np.bincount((key >> np.uint64(44)).astype(np.int64), w, part.num_rows))
                both, i, j = np.intersect1d(keys[0], keys[1], assume_unique=True, return_indices=True)
                shared = np.bincount((both >> np.uint64(44)).astype(np.int64), np.minimum(mass[0][i], mass[1][j]), part.num_rows)
                alike = shared >= SIMILARITY * (sums[0] + sums[1] - shared) - 1e-9
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(alike))

    return keep


def _occurrences(weights: np.ndarray):
    """Text number, key and weight of each occurrence of a shingle; the n-th ones of two texts have equal keys."""

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers, keys, masses = [], [], []
        for start, _, block in word_blocks(texts, lower=True):
            text, shingle, counts = _weighted_shingles(block)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            numbers.append(np.repeat(text + start, counts))
            keys.append(np.repeat(shingle, counts) + (nth.astype(np.uint64) << np.uint64(44)))
            masses.append(np.repeat(weights[(shingle & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)], counts))
        return np.concatenate(numbers), np.concatenate(keys), np.concatenate(masses).astype(float)

    return find


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, class_id (the smallest doc_id of its group) and kept.

    Documents with the same words, ASCII case aside, form one class at once; different texts
    are linked where the weighted Jaccard similarity of their five-word shingles, weighted by
    count and inverse document frequency, is 0.8 or more, and links chain. `kept` marks one
    document of each class. A text without words is alone in its class, and so is each null
    doc_id. Repeated rows of a document are all returned, one of them kept. No rows in, none out.
    """
    job = "near_documents"
    weights = shingle_weights(docs)
    signed = stored(signatures(docs, weights), job)
    texts = stored(signed.filter("words is not null and doc_id is not null").groupBy("words").agg(
        F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), job)
    buckets = shared_buckets(texts.select("id", F.explode("bands").alias("bucket")), job)
    ids = buckets.select("id").distinct()
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")
    bodies = stored(in_cells(source, "id", ids, "id").join(ids, "id", "left_semi").groupBy("id").agg(
        F.max("text").alias("text")), job)

    def similar(pairs: DataFrame) -> DataFrame:
        return with_texts(pairs, bodies).mapInArrow(_keep_similar(weights), "a long, b long")

    def similar_in_blocks(members: DataFrame, large: DataFrame) -> DataFrame:
        return block_pairs(members, large, bodies).groupBy("bucket", "i", "j").applyInArrow(
            alike_in_block(_occurrences(weights), SIMILARITY), "a long, b long")

    roots = link_groups(buckets, similar, similar_in_blocks, job)
    classes = texts.join(roots, texts["id"] == roots["node"], "left").select(
        "words", F.coalesce("root", "id").alias("class_id"))
    found = signed.select("doc_id", "words").join(classes, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    # rows without an id are all kept, so they need not meet in one task
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    first = Window.partitionBy("doc_id", "apart").orderBy("class_id")
    return found.withColumn("apart", apart).withColumn("row", F.row_number().over(first)).select(
        "doc_id", "class_id",
        (F.col("doc_id").isNull() | ((F.col("doc_id") == F.col("class_id")) & (F.col("row") == 1))).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, with one row of each group of near-duplicates: that of the smallest doc_id.

    Each row is compared by its own text, also where ids repeat or are missing. Texts without words
    are no copies of each other, but of the rows that give one doc_id such a text one stays.
    """
    job = "near_documents"
    row, rejected = unused_name(docs, "row"), unused_name(docs, "rejected")
    keyed = numbered(docs, row, job)
    classes = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "class_id")
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = keyed.select(F.col(row).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("order"),
                        F.when(blank, F.col("doc_id")).alias("blank_id"))
    placed = stored(rows.join(classes, "row").withColumn(
        "class_id", F.when(F.col("blank_id").isNull(), F.col("class_id"))), job)
    first = placed.groupBy("blank_id", "class_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "order", "row")).getField("row").alias("row"))
    others = placed.join(first, "row", "left_anti").select(F.col("row").alias(row), F.lit(1).alias(rejected))
    return with_marks(keyed, row, others, rejected, job).filter(F.col(rejected) == 0).select(*docs.columns)


def near_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
