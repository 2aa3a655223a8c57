"""Language-model scores by deleted interpolation of word and word-pair frequencies.

Counts of pairs of words outgrow any one machine, so they are never collected. The documents are
packed into chunks. A chunk asks for the corpus-wide count of each distinct word and pair it
holds; the questions are dealt out by hash, summed, answered, and joined to their chunk again.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.tables import stored
from adsentry.llm.words import WordBlock, mix, text_blocks

#: Bytes of text in a chunk, and bytes of text for each part that counts are dealt out to.
CHUNK_BYTES, PART_BYTES = 8 << 20, 16 << 20
#: Bytes of a pair's hash that are sent: two pairs in 2 ** 20 or more share them. Words are sent in full.
PAIR_BYTES = 6
#: Contexts are grouped by the power of 8 of their frequency; each group has its own mixture weight.
GROUPS = 7
#: Weights that a mixture can take.
WEIGHTS = np.array([0.0, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.11, 0.16, 0.22, 0.3, 0.4, 0.5, 0.62, 0.75, 0.88])
#: Bins of the log ratio of pair to word frequency in which held-out tokens are gathered.
RATIO_BINS, RATIO_STEP = 128, 0.25
_END = np.uint64(0xD1B54A32D192ED03)
_PACKED = "chunk long, doc_ids array<long>, lengths array<int>, texts binary"


def in_training(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 7 != 2


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, lengths, texts, size = [], [], [], 0

    def row() -> pa.RecordBatch:
        packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
        return pa.record_batch({
            "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
            "lengths": pa.array([lengths], pa.list_(pa.int32())), "texts": pa.array([packed], pa.binary())})

    for batch in batches:
        for at, to, data, bounds in text_blocks(batch.column(1)):
            ids += batch.column(0).slice(at, to - at).to_pylist()
            lengths += np.diff(bounds).tolist()
            texts.append(data.tobytes())
            size += len(data)
            if size >= CHUNK_BYTES:
                yield row()
                ids, lengths, texts, size = [], [], [], 0
    if ids:
        yield row()


class Chunk:
    """Tokens of a chunk's documents: word hashes in lower case, and an end after each document."""

    def __init__(self, doc_ids: list[int | None], lengths: np.ndarray, texts: bytes):
        raw = np.frombuffer(pa.decompress(texts, int(lengths.sum()), "zstd", asbytes=True), np.uint8)
        self.doc_ids = doc_ids
        bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        tokens, counts = [], []
        at = 0
        while at < len(lengths):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 20), side="right")) - 1)
            block = WordBlock(raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], lower=True)
            tokens.append(np.insert(block.hashes, block.first[1:], _END))
            counts.append(block.counts + 1)
            at = to
        token = np.concatenate(tokens)
        self.counts = np.concatenate(counts)
        self.training = np.array([in_training(i) for i in doc_ids])
        learned = np.repeat(self.training, self.counts)
        before = np.concatenate([[_END], token[:-1]])
        # distinct words, then distinct pairs, each with the times they stand in training documents
        self.words, self.word = np.unique(token, return_inverse=True)
        pairs, self.pair = np.unique(mix(before * np.uint64(0x2545F4914F6CDD1D) + token), return_inverse=True)
        self.context = np.concatenate([[np.searchsorted(self.words, _END)], self.word[:-1]])
        self.learned = learned
        self.questions = [(self.words, np.bincount(self.word, learned, len(self.words)).astype(np.uint32)),
                          (pairs, np.bincount(self.pair, learned, len(pairs)).astype(np.uint32))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, Chunk]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch, i, Chunk(batch.column("doc_ids")[i].as_py(), np.array(batch.column("lengths")[i].as_py(), np.int64),
                                  batch.column("texts")[i].as_py())


def _pack_keys(keys: np.ndarray, width: int) -> bytes:
    """The first `width` bytes of each key."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_keys(packed: bytes, width: int) -> np.ndarray:
    keys = np.zeros((len(packed) // width, 8), np.uint8)
    keys[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return keys.view(">u8").ravel().astype(np.uint64)


def _ask(bits: int):
    """Questions by part: the hashes' first `bits` bits, plus 2 ** bits for pairs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, chunk in _chunks(batches):
            for kind, (keys, counts) in enumerate(chunk.questions):
                cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                parts = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch({
                    "part": pa.array(parts + (kind << bits), pa.int64()),
                    "chunk": pa.array([batch.column("chunk")[i].as_py()] * len(parts), pa.int64()),
                    "keys": pa.array([_pack_keys(keys[cuts[p] : cuts[p + 1]], PAIR_BYTES if kind else 8)
                                      for p in parts], pa.binary()),
                    "counts": pa.array([counts[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary())})

    return ask


def _answer(part: pa.Table) -> pa.Table:
    """Total counts for each chunk's questions in one part; the first row also has the part's sums."""
    width = len(part["keys"][0].as_py()) * 4 // len(part["counts"][0].as_py())
    keys = [_unpack_keys(k, width) for k in part["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in part["counts"].to_pylist()])
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts, len(found)).astype(np.uint64)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    answers = [pa.compress(a.tobytes(), "zstd", asbytes=True) for a in np.split(totals[which], cuts)]
    rest = [0] * (len(keys) - 1)
    return pa.table({"part": part["part"], "chunk": part["chunk"], "size": pa.array([len(k) for k in keys], pa.int64()),
                     "totals": pa.array(answers, pa.binary()), "tokens": pa.array([int(totals.sum()), *rest], pa.int64()),
                     "types": pa.array([int((totals > 0).sum()), *rest], pa.int64())})


def _measure(tokens: int, types: int):
    """Per document the parts of its score, and per chunk (doc_id null) the ratios of its held-out tokens."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, chunk in _chunks(batches):
            answers = sorted(batch.column("answers")[i].as_py(), key=lambda a: a["part"])
            totals = np.concatenate([np.frombuffer(pa.decompress(a["totals"], a["size"] * 8, "zstd", asbytes=True), np.uint64)
                                     for a in answers]).astype(np.float64)
            word = totals[: len(chunk.words)][chunk.word]
            context = totals[: len(chunk.words)][chunk.context]
            pair = totals[len(chunk.words) :][chunk.pair]
            base = (word + 1) / (tokens + types + 1)
            group = np.minimum(np.log2(np.maximum(context, 1)) / 3, GROUPS - 1).astype(np.int64)
            doc = np.repeat(np.arange(len(chunk.counts)), chunk.counts)
            sums = lambda values: np.bincount(doc, values, len(chunk.counts))
            # the score under each weight a group can have, relative to that of the words alone
            ratio = np.where(context > 0, pair / np.maximum(context, 1), base) / base
            gains = np.zeros((len(chunk.counts), GROUPS * len(WEIGHTS)), np.float32)
            for g in range(GROUPS):
                own = np.flatnonzero(group == g)
                for k, weight in enumerate(WEIGHTS):
                    gains[:, g * len(WEIGHTS) + k] = np.bincount(
                        doc[own], np.log10(1 - weight + weight * ratio[own]), len(chunk.counts))
            # each training token is held out in turn: its own occurrence doesn't count
            own = np.flatnonzero(chunk.learned & (context > 1))
            left = (pair[own] - 1) / (context[own] - 1) / (word[own] / (tokens + types))
            bins = np.where(left > 0, np.clip(np.log(np.maximum(left, 1e-30)) / RATIO_STEP + RATIO_BINS // 2, 1, RATIO_BINS - 1), 0)
            held_out = np.bincount(group[own] * RATIO_BINS + bins.astype(np.int64), minlength=GROUPS * RATIO_BINS)
            n = len(chunk.doc_ids)
            yield pa.record_batch({
                "is_document": pa.array([True] * n + [False]), "doc_id": pa.array([*chunk.doc_ids, None], pa.int64()),
                "held_out": pa.array([*~chunk.training, False]), "n_tokens": pa.array([*chunk.counts, 0], pa.int64()),
                "n_known": pa.array([*sums(word > 0).astype(np.int64), 0], pa.int64()),
                "base_score": pa.array([*sums(np.log10(base)), 0.0], pa.float64()),
                "gains": pa.array([*gains, None], pa.list_(pa.float32())),
                "ratios": pa.array([None] * n + [held_out], pa.list_(pa.int64()))})

    return measure


def mixture_weights(held_out: np.ndarray, rounds: int = 200) -> list[int]:
    """Expectation-maximisation per context group on (group, ratio bin) counts; positions in `WEIGHTS`."""
    ratio = np.exp((np.arange(RATIO_BINS) - RATIO_BINS // 2 + 0.5) * RATIO_STEP)
    ratio[0] = 0
    chosen = []
    for counts in held_out.reshape(GROUPS, RATIO_BINS):
        weight = 0.5 if counts.sum() else 0.0
        for _ in range(rounds if counts.sum() else 0):
            weight = float((counts * weight * ratio / (1 - weight + weight * ratio)).sum() / counts.sum())
        chosen.append(int(np.abs(WEIGHTS - weight).argmin()))
    return chosen


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words in ASCII lower case and one end per text. Documents whose id has a crc32 of
    2 modulo 7 are held out; all others are learned from. `base_score` is the log10 probability
    with add-one smoothed word frequencies. `score` mixes these with the maximum-likelihood
    frequency of a word after the one before it (the end, for the first), with a weight for
    each group of contexts of like frequency. The weights are learned on all training tokens,
    each held out in turn. A null text is empty: one end. Repeated rows count each time.
    """
    job = "language_model"
    packed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack, _PACKED), job)
    size = packed.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(max(1, size / PART_BYTES)))))
    asked = packed.mapInArrow(_ask(bits), "part long, chunk long, keys binary, counts binary")
    answered = stored(asked.groupBy("part").applyInArrow(
        _answer, "part long, chunk long, size long, totals binary, tokens long, types long"), job)
    tokens, types = answered.filter(F.col("part") < (1 << bits)).agg(F.sum("tokens"), F.sum("types")).first()
    answers = answered.groupBy("chunk").agg(F.collect_list(F.struct("part", "size", "totals")).alias("answers"))
    parts = stored(packed.join(answers, "chunk").mapInArrow(
        _measure(tokens or 0, types or 0),
        "is_document boolean, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
        "gains array<float>, ratios array<long>"), job)
    held_out = np.zeros(GROUPS * RATIO_BINS)
    for row in parts.filter("not is_document").select(F.posexplode("ratios").alias("i", "n")).groupBy("i").agg(
            F.sum("n").alias("n")).collect():
        held_out[row["i"]] = row["n"]
    gain = sum((F.col("gains")[g * len(WEIGHTS) + k].cast("double") for g, k in enumerate(mixture_weights(held_out))), F.lit(0.0))
    return parts.filter("is_document").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score",
        (F.col("base_score") + gain).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
