"""Token ids of documents as Parquet list columns, in doc_id order, and their read-back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsentry.llm.words import WordBlock, text_blocks
from adsentry.session import run_dir

END_ID = 2
#: Distinct words whose ids a worker remembers, some 30 bytes each, and words encoded as one text.
CACHED_WORDS, WORDS_PER_TEXT = 1_500_000, 50
#: Row groups and pages small enough to read a few documents, version 2 pages for delta encoding of the plain
#: columns, and a dictionary for the ids. Spark's writer adds column and offset indexes for the pages.
FILE_FORMAT = {
    "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false", "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20), "compression": "zstd",
}

_workers: dict[bytes, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    It is for tokenizers that drop white space and never join what it parts, so that a text's ids
    are those of its words in a row. Known words are kept in flat arrays: their hashes in order, and where
    each word's ids begin and end among all ids.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        (self.mark,) = self.tokenizer.encode("|", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begin, self.size = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self.ids = np.array([END_ID], dtype=np.int32)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of each word's ids.

        Some words are encoded as one text, each closed by a mark, which is faster than one by one.
        """
        odd = [i for i, w in enumerate(words) if b"|" in w]
        plain = words.copy() if odd else words
        for i in odd:
            plain[i] = b"x"
        texts = [(b" | ".join(plain[i : i + WORDS_PER_TEXT]) + b" |").decode() for i in range(0, len(plain), WORDS_PER_TEXT)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), dtype=np.int32)
        closes = ids == self.mark
        flat, sizes = ids[~closes], (np.diff(np.flatnonzero(closes), prepend=-1) - 1).astype(np.int32)
        if odd:
            pieces = np.split(flat, np.cumsum(sizes)[:-1])
            for i in odd:
                pieces[i] = np.array(self.tokenizer.encode(words[i].decode(), add_special_tokens=False).ids, dtype=np.int32)
                sizes[i] = len(pieces[i])
            flat = np.concatenate(pieces)
        return flat, sizes

    def _learn(self, raw: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add the words raw[starts:ends], whose `hashes` ascend."""
        data = raw.tobytes()
        flat, sizes = self._encode_words([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, at, sizes)
        self.ids = np.concatenate([self.ids, flat])

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, each closed by the end id, and the bounds of each text's ids."""
        block = WordBlock(data, bounds)
        distinct, one, which = np.unique(block.hashes, return_index=True, return_inverse=True)
        at, known = self._places(distinct)
        if not known.all():
            if len(self.hashes) + np.count_nonzero(~known) > CACHED_WORDS:
                self.forget()
                known[:] = False
            new = one[~known]
            self._learn(data, distinct[~known], block.starts[new], block.ends[new])
            at, _ = self._places(distinct)
        # each word's place among the known ids, and that of the end id after each text
        begin = np.insert(self.begin[at][which], block.first[1:], 0)
        size = np.insert(self.size[at][which], block.first[1:], 1)
        cuts = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], size)]
        return ids, cuts[block.first + np.arange(len(block.first))]


def _encoder(definition: bytes) -> WordEncoder:
    key = zlib.crc32(definition).to_bytes(4, "big")
    if key not in _workers:
        _workers[key] = WordEncoder(definition)
    return _workers[key]


def write_token_ids(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write doc_id, n_tokens, before and ids of all `docs` (doc_id, text) under `path`, a new folder.

    Files and rows ascend by doc_id (null first); `shard` numbers the files' parts in that order and
    `before` counts the ids that stand before a document in its part. A null text is empty and
    has the end id alone; repeated rows are written as often as they come.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(definition), 0
        for batch in batches:
            for at, to, data, bounds in text_blocks(batch.column(2)):
                ids, cuts = encoder.encode(data, bounds)
                yield pa.record_batch({
                    "shard": batch.column(0).slice(at, to - at), "doc_id": batch.column(1).slice(at, to - at),
                    "n_tokens": pa.array(np.diff(cuts)), "before": pa.array(before + cuts[:-1]),
                    "ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))})
                before += int(cuts[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(
        encode, "shard int, doc_id long, n_tokens long, before long, ids array<int>"
    ).write.options(**FILE_FORMAT).parquet(path)


def _shard_starts(rows: DataFrame) -> DataFrame:
    """(shard, base): the ids in all parts before each."""
    sums = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    return sums.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and n_tokens, without reading the ids."""
    rows = spark.read.parquet(path).select("shard", "doc_id", "n_tokens", "before")
    return rows.join(_shard_starts(rows), "shard").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        flat, cuts = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        sums = [zlib.crc32(flat[a:b].astype("<u4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64()), *batch.columns[4:]],
                                         ["shard", "doc_id", "before", "ids_crc32", "n_tokens"])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files under `path`."""
    rows = spark.read.parquet(path)
    sums = rows.select("shard", "doc_id", "before", "ids", "n_tokens").mapInArrow(
        _checksums, "shard int, doc_id long, before long, ids_crc32 long, n_tokens long")
    return sums.join(_shard_starts(rows), "shard").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write `docs` as token files in a new folder and return `token_checksums` of them.

    `tokenizer_file` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = run_dir(docs.sparkSession, "token_files")
    write_token_ids(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_checksums(docs.sparkSession, path)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenized(spark.read.parquet(f"{data_dir}/documents.parquet"))
