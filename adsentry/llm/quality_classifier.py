"""Text quality classifier on learned word and character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.words import SPACE, WordBlock, range_hashes, text_blocks

#: Hash buckets of the vector table, and the vectors' length.
BUCKETS, DIMENSIONS = 1 << 18, 8
#: Lengths of the character n-grams within words; whole words are features too.
NGRAMS = (1, 3)
#: Most labelled documents that the model learns from: those with the smallest hash of their id.
TRAINING_DOCUMENTS = 4_000
EPOCHS, RATE = 12, 0.6
THRESHOLD = 0.3


def features(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and character n-gram of a block."""
    data, bounds = block.data, block.bounds
    texts = [np.repeat(np.arange(len(bounds) - 1), block.counts)]
    found = [block.hashes]
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    edges = np.concatenate([chars, [len(data)]])
    spaces = np.concatenate([[0], np.cumsum(SPACE[data])])
    owner = np.searchsorted(bounds, chars, side="right") - 1
    for n in NGRAMS:
        start, end, text = edges[: -n], edges[n:], owner[: max(0, len(chars) - n + 1)]
        whole = (spaces[start] == spaces[end]) & (end <= bounds[text + 1])
        texts.append(text[whole])
        found.append(range_hashes(data, start[whole], end[whole]) + np.uint64(n))
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - 18)).astype(np.int32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, bounds in text_blocks(batch.column(1)):
            text, bucket = features(WordBlock(data, bounds))
            keys, counts = np.unique(text * BUCKETS + bucket, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(to - at + 1) * BUCKETS)
            rows = [(keys[a:b] % BUCKETS, counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch({
                "label": batch.column(0).slice(at, to - at),
                "buckets": pa.array([b.astype("<i4").tobytes() for b, _ in rows], pa.binary()),
                "counts": pa.array([c.astype("<i4").tobytes() for _, c in rows], pa.binary())})


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 3) -> tuple[np.ndarray, float]:
    """Learn vectors and a softmax layer by stochastic gradient descent.

    An example is (label 0 or 1, feature buckets, their counts). A document's vector is the mean of
    its features' vectors. Returned is what scoring needs: each bucket's share in the difference
    of the two classes' outputs, and the difference of their biases.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    examples = [(y, b, (c / c.sum()).astype(np.float32)) for y, b, c in examples if len(b)]
    steps = max(1, EPOCHS * len(examples))
    step = 0
    for _ in range(EPOCHS):
        for i in draw.permutation(len(examples)):
            label, buckets, share = examples[i]
            rate = RATE * (1 - step / steps)
            step += 1
            hidden = share @ vectors[buckets]
            out = hidden @ layer + bias
            out = np.exp(out - out.max())
            error = -out / out.sum()
            error[label] += 1
            # a feature's vector moves by its share of the document; the square root evens out rare and common ones
            vectors[buckets] += rate * np.sqrt(share)[:, None] * (layer @ error)
            layer += rate * np.outer(hidden, error)
            bias += rate * 0.1 * error
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def is_held_out() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most `TRAINING_DOCUMENTS` labelled documents that aren't held out."""
    chosen = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("quality").cast("int").alias("label"), "text").mapInArrow(
        _count_features, "label int, buckets binary, counts binary").toArrow()
    examples = [(y, np.frombuffer(b, "<i4"), np.frombuffer(c, "<i4")) for y, b, c in zip(
        rows["label"].to_pylist(), rows["buckets"].to_pylist(), rows["counts"].to_pylist())]
    examples.sort(key=lambda x: (len(x[1]), x[0], x[1].tobytes()))
    return train(examples)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, score (the probability of label 1) and predicted (score >= 0.3).

    Only the text counts. A null text or one without words has the score of the biases alone.
    """
    shares, bias = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in text_blocks(batch.column(1)):
                text, bucket = features(WordBlock(data, bounds))
                total = np.bincount(text, shares[bucket], to - at)
                mean = total / np.maximum(1, np.bincount(text, minlength=to - at))
                yield pa.record_batch({"doc_id": batch.column(0).slice(at, to - at),
                                       "score": pa.array(1 / (1 + np.exp(-(mean + bias))))})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
