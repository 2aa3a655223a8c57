"""Quality rules: text statistics, and lines that many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.tables import numbered, stored, unused_name, with_marks
from adsentry.llm.words import SPACE, WordBlock, mix, range_hashes, text_blocks

JOB = "quality_rules"
LEAST_WORDS = 50
#: Greatest percentage of words that stand in repeated three-word windows.
MOST_REPEATED = 50
#: A line in more documents of one host than this is removed.
MOST_DOCUMENTS = 20
#: A document is depleted if fewer of its words than this share are left, or fewer than `LEAST_LEFT`.
LEAST_SHARE_LEFT, LEAST_LEFT = 0.2, 10
#: Marks of documents that are rejected, or kept without some of their lines.
REJECTED, CHANGED = 1, 2

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = 10


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(block: WordBlock) -> np.ndarray:
    """Per text, the words covered by three-word windows that the text has twice or more."""
    hashes, first = block.shingles(3)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = block.counts[text] >= 3
    at = (np.arange(len(hashes)) - first[text] + block.first[text])[whole]
    own = mix(hashes[whole] ^ mix(text[whole].astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    repeated = np.zeros(len(own), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(block.hashes) + 3, dtype=bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    return _sums(covered, block.first)


def _line_lists(block: WordBlock) -> tuple[np.ndarray, ...]:
    """Lines that hold a word: text, exact hash, hash of the words in lower case, number of words, place in the text."""
    breaks = np.flatnonzero(block.data == _NEWLINE)
    starts = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    ends = ends - (block.data[ends - 1] == _NEWLINE)
    first = np.searchsorted(block.starts, np.concatenate([starts, [len(block.data)]]))
    words = np.diff(first)
    some = words > 0
    exact = range_hashes(block.data, starts, ends)[some]
    lower = WordBlock(block.data, block.bounds, lower=True).hashes
    place = np.arange(len(lower), dtype=np.uint64) - np.repeat(first[:-1], words).astype(np.uint64)
    spread = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lower + place * np.uint64(0x9E3779B97F4A7C15)))])
    normal = mix(spread[first[1:]] - spread[first[:-1]])[some]
    text = np.searchsorted(block.bounds, starts[some], side="right") - 1
    place = np.flatnonzero(some) - np.searchsorted(starts, block.bounds[text])
    return text, exact, normal, words[some], place


def _digests(lines: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, one hash of all its lines in their order."""
    place = np.arange(len(lines)) - np.repeat(offsets[:-1], np.diff(offsets))
    spread = mix(lines + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
    return mix(total[offsets[1:]] - total[offsets[:-1]])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, bounds in text_blocks(batch.column(2)):
            block = WordBlock(data, bounds)
            n = to - at
            text, exact, normal, words, place = _line_lists(block)
            lines = np.bincount(text, minlength=n)
            _, first_seen = np.unique(mix(exact ^ mix(text.astype(np.uint64))), return_index=True)
            distinct = np.bincount(text[first_seen], minlength=n)
            offsets = np.concatenate([[0], np.cumsum(lines)])
            listed = lambda values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(at, n), "host": batch.column(1).slice(at, n),
                "row": batch.column(3).slice(at, n),
                "n_words": pa.array(block.counts.astype(np.int64)),
                "word_chars": pa.array(_sums(~SPACE[data] & ((data & 0xC0) != 0x80), bounds)),
                "n_symbols": pa.array(_sums(_SYMBOL[data], bounds)),
                "n_dup_lines": pa.array(lines - distinct),
                "n_repeat_words": pa.array(_repeated_words(block)),
                "digest": pa.array(_digests(normal, offsets).view(np.int64)),
                "lines": listed(normal.view(np.int64)), "line_words": listed(words.astype(np.int64)),
                "line_places": listed(place.astype(np.int32))})


_MEASURED = ("doc_id long, host string, row long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, digest long, lines array<long>, line_words array<long>, line_places array<int>")


def _judged(docs: DataFrame) -> DataFrame:
    """The verdicts of `quality_verdicts`, with `row`, the key in the column `_row` of `docs`, and `places`.

    `places` are the numbers, from 0, of the lines to remove; null if there are none.
    """
    measured = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("host"), "text", "_row")
                      .mapInArrow(_measure, _MEASURED), JOB)
    lines = measured.select("row", "host", "digest", F.explode(
        F.arrays_zip("lines", "line_words", "line_places")).alias("l")).select(
        "row", "host", "digest", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"),
        F.col("l.line_places").alias("place"))
    common = lines.groupBy("host", "line").agg(F.countDistinct("digest").alias("documents")).filter(
        F.col("documents") > MOST_DOCUMENTS).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    removed = lines.join(common, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host"))).groupBy(
        F.col("row").alias("_row")).agg(F.sum("words").alias("removed"), F.collect_set("place").alias("places"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return measured.join(removed, F.col("row") == F.col("_row"), "left").select(
        "row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        left.alias("words_left"),
        (~failed & (left >= LEAST_LEFT) & (left >= LEAST_SHARE_LEFT * F.col("n_words"))).alias("kept"), "places")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text, source): text statistics, base_failed, words_left and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated three-word windows.
    The method then removes lines, compared by their words without ASCII case, that stand in more
    than 20 documents of a host (`source`), and rejects a document that this leaves with under a
    fifth of its words or under 10. Copies, whose lines all agree, count as one document, so that a
    text isn't lost because it was copied. Texts that differ in any line count separately, as pages
    that share a long menu do: of more than 20 near copies on one host only their own lines are left.
    Null texts are empty and fail; null hosts are one host; repeated rows are judged alike.
    """
    return _judged(docs.withColumn("_row", F.monotonically_increasing_id())).drop("row", "places")


def passing_documents(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, without the rows that the quality rules reject; see `quality_verdicts`.

    The lines that many documents of a host repeat are taken out of the texts of the others.
    """
    # ids can repeat or be missing, so each row has a key of its own
    row, mark, places = (unused_name(docs, name) for name in ("row", "mark", "places"))
    keyed = numbered(docs, row, JOB)
    judged = _judged(keyed.select("doc_id", "source", "text", F.col(row).alias("_row")))
    changes = stored(judged.filter("not kept or places is not null").select(
        F.col("row").alias(row), F.when(F.col("kept"), CHANGED).otherwise(REJECTED).alias(mark), F.col("places").alias(places)), JOB)
    marked = with_marks(keyed, row, changes.select(row, mark), mark, JOB)
    # only texts that lose lines meet the numbers of these lines
    changed = marked.filter(F.col(mark) == CHANGED).join(changes.filter(F.col(mark) == CHANGED).select(row, places), row)
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")
    return marked.filter(F.col(mark) == 0).select(*docs.columns).unionByName(
        changed.withColumn("text", rest).select(*docs.columns))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
