"""How two tokenizers cut the same texts: aligned token groups and corpus-wide counts of linked token pairs.

Offsets at which tokens of both tokenizers end cut a text into groups; within a group every token
of the one is linked to every token of the other. One pass over the texts stores each document's groups
and linked pairs. Tasks then count the documents that hold each pair. A minimal perfect hash numbers the
pairs, so that their counts are plain vectors, summed in a tree, and looked up for the stored links.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.perfect_hash import PerfectHash
from adsentry.llm.tables import stored
from adsentry.llm.words import SPACE, range_hashes, text_blocks

#: Bytes of text aligned at once; pieces of this size in characters are encoded in one call.
BLOCK_BYTES, PIECE_BYTES = 3 << 19, 1 << 15
#: Pairs whose counts are broadcast at once, some 9 bytes each. More pairs take more passes.
PAIRS_PER_PASS = 1 << 24
#: Documents whose links are counted or looked up at once.
LINK_ROWS = 1000
#: Partial counts that a task holds before it merges them, length of a piece of a count vector, and vectors summed at once.
HELD_COUNTS, VECTOR, FAN_IN = 1 << 21, 1 << 16, 8
B_BITS = 16

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
#: A linked pair as it is stored: bytes take far less memory in Spark than arrays of numbers.
LINK = np.dtype([("b", "<u2"), ("a", "<u4")])

_workers: dict[tuple[int, int], Aligner] = {}


def _byte_of_character() -> dict[str, int]:
    """Characters that byte-level tokenizers write bytes as: printable Latin-1 ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Alignment:
    """Groups of distinct stretches of text. Arrays ending in `_first` bound each stretch's (or group's) entries."""

    def __init__(self, size: int):
        self.valid = np.ones(size, dtype=bool)
        self.sums = np.zeros((4, size), dtype=np.int64)  # tokens of each tokenizer, groups, links
        self.pairs = np.zeros(0, dtype=np.int64)
        self.pair_first = np.zeros(size + 1, dtype=np.int64)
        self.texts: list[str] = []


class Aligner:
    """Aligns a byte-level tokenizer (a) with a SentencePiece model (b).

    Both cut before a single space between other characters, whatever else the text holds, so a
    text's groups are those of its stretches between such places and each distinct stretch of a block is
    encoded once.
    """

    def __init__(self, a_file: bytes, b_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        byte = _byte_of_character()
        names = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        if len(self.b_bytes) > 1 << B_BITS or len(self.a_bytes) > 1 << 31:
            raise ValueError("a vocabulary is too large for pair keys")
        self.a_size, self.b_size = (np.array([len(x) for x in t], dtype=np.int64) for t in (self.a_bytes, self.b_bytes))
        # an id with what follows it in the digest: the next id of its side, the other side, the next group
        self.names = [*[f"{i}," for i in range(len(self.a_bytes))], *[f"{i}|" for i in range(len(self.a_bytes))],
                      *[f"{i}," for i in range(len(self.b_bytes))], *[f"{i};" for i in range(len(self.b_bytes))]]

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts with a space before each: the bytes, where stretches start, and the first stretch of each text."""
        data = np.insert(data, bounds[:-1], 32)
        bounds = bounds + np.arange(len(bounds))
        padded = np.concatenate([[32, 32, 32], data, [32]]).astype(np.uint8)
        before, two, after = padded[2:-2], padded[1:-3], padded[4:]
        # white space beyond ASCII ends in these bytes; some other characters do, too, which only makes stretches longer
        wide = ((two == 0xC2) & ((before == 0x85) | (before == 0xA0))) | np.isin(two, [0x80, 0x81, 0x9A]) & (before >= 0x80)
        cut = (data == 32) & ~SPACE[before] & ~SPACE[after] & ~wide & ~((before >= 0x1C) & (before <= 0x1F))
        cut[bounds[:-1]] = True
        starts = np.flatnonzero(cut)
        return data, starts, np.searchsorted(starts, bounds)

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        a = [np.array(x.ids, dtype=np.int64) for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = [np.array(x, dtype=np.int64) for x in self.b.encode([t[1:] for t in texts], num_threads=1)]
        return list(zip(a, b))

    def _same_bytes(self, raw: bytes, a: np.ndarray, b: np.ndarray) -> bool:
        return all(b"".join(map(table.__getitem__, ids.tolist())) == raw for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))

    def align(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Alignment:
        """Groups of the stretches data[starts:ends], given in the order of `starts`."""
        out = Alignment(len(starts))
        sizes = ends - starts
        open_end = SPACE[data[ends - 1]]  # only a text's last stretch; what follows would change its tokens
        opens = np.diff(np.cumsum(sizes) // PIECE_BYTES, prepend=-1) != 0
        opens |= open_end | np.append(False, open_end[:-1])
        firsts = np.append(np.flatnonzero(opens), len(starts))
        raw = data.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist()))
        groups = [(i, j) for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
        found: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        while groups:
            texts = [b"".join(raw[s:e] for s, e in spans[i:j]) for i, j in groups]
            again = []
            for (i, j), text, (a, b) in zip(groups, texts, self._encode([t.decode() for t in texts])):
                if self._same_bytes(text, a, b):
                    found.append((i, j, a, b))
                elif j - i == 1:
                    out.valid[i] = False
                else:  # halves, until the stretch that a tokenizer changes is alone
                    again += [(i, (i + j) // 2), ((i + j) // 2, j)]
            groups = again
        found.sort(key=lambda x: x[0])
        self._groups(out, sizes, found)
        return out

    def _groups(self, out: Alignment, sizes: np.ndarray, found: list) -> None:
        if not found:
            out.texts = [""] * len(sizes)
            return
        a, b = (np.concatenate([x[k] for x in found]) for k in (2, 3))
        kept = np.concatenate([np.arange(i, j) for i, j, *_ in found])
        stretch_end = np.cumsum(sizes[kept])
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_to, b_to = np.searchsorted(a_end, cuts, side="right"), np.searchsorted(b_end, cuts, side="right")
        a_from, b_from = np.append(0, a_to[:-1]), np.append(0, b_to[:-1])
        n_a, n_b = a_to - a_from, b_to - b_from
        last = np.searchsorted(cuts, stretch_end, side="right")  # groups up to each stretch's end
        for row, counts in enumerate((n_a, n_b, np.ones(len(cuts), np.int64), n_a * n_b)):
            out.sums[row, kept] = np.diff(np.append(0, np.cumsum(counts))[last], prepend=0)
        links = n_a * n_b
        nth = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        wide = np.repeat(n_b, links)
        out.pairs = (a[np.repeat(a_from, links) + nth // wide] << B_BITS) | b[np.repeat(b_from, links) + nth % wide]
        out.pair_first = np.append(0, np.cumsum(out.sums[3]))
        # both sides' ids in the order of the digest: a group's a tokens, then its b tokens
        a_at = np.arange(len(a)) + np.repeat(b_from, n_a)
        b_at = np.arange(len(b)) + np.repeat(a_to, n_b)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[a_at] = a
        order[b_at] = b + 2 * len(self.a_bytes)
        order[a_at[a_to - 1]] += len(self.a_bytes)
        order[b_at[b_to - 1]] += len(self.b_bytes)
        names = list(map(self.names.__getitem__, order.tolist()))
        upto = np.append(0, np.cumsum(out.sums[0] + out.sums[1])).tolist()
        out.texts = ["".join(names[i:j]) for i, j in zip(upto[:-1], upto[1:])]

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Alignment]]:
        """For each block of texts: from, to, the stretches in order as numbers of distinct ones, each text's first, and these."""
        for at, to, data, bounds in text_blocks(texts, BLOCK_BYTES):
            data, starts, first = self.stretches(data, bounds)
            ends = np.append(starts[1:], len(data))
            hashes = range_hashes(data, starts, ends)
            _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            order = np.argsort(one)
            number = np.empty(len(one), dtype=np.int64)
            number[order] = np.arange(len(one))
            one = one[order]
            yield at, to, number[which], first, self.align(data, starts[one], ends[one])


def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    key = zlib.crc32(a_file), zlib.crc32(b_file)
    if key not in _workers:
        _workers[key] = Aligner(a_file, b_file)
    return _workers[key]


def _forget_aligners() -> None:
    """Give back the memory that aligning took, in a worker that goes on with stored links."""
    _workers.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _tokenless(which: np.ndarray, first: np.ndarray, found: Alignment, texts: pa.Array) -> np.ndarray:
    """Texts that have no tokens: empty ones, and those that a tokenizer changes."""
    changed = np.append(0, np.cumsum(~found.valid[which]))
    size = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    return (np.diff(changed[first]) > 0) | (size == 0)


def _merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


def _packed(pairs: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    links = np.empty(len(pairs), dtype=LINK)
    links["a"], links["b"] = pairs >> B_BITS, pairs & ((1 << B_BITS) - 1)
    offsets = (bounds * LINK.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(links.tobytes())])


def linked_documents(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """Per row of `docs` (doc_id, text): its tokens, groups and their digest, and all its linked pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_file, b_file)
        for batch in batches:
            for at, to, which, first, found in aligner.blocks(batch.column(1)):
                none = _tokenless(which, first, found, batch.column(1).slice(at, to - at))
                sums = [np.diff(np.append(0, np.cumsum(x[which]))[first]) * ~none for x in found.sums]
                numbers, cuts = which.tolist(), first.tolist()
                digests = ["" if empty else hashlib.sha256(
                    "".join(map(found.texts.__getitem__, numbers[i:j]))[:-1].encode()).hexdigest()
                    for i, j, empty in zip(cuts[:-1], cuts[1:], none.tolist())]
                used = which[~np.repeat(none, np.diff(first))]
                n = np.diff(found.pair_first)[used]
                rows = np.arange(n.sum()) + np.repeat(found.pair_first[used] - (np.cumsum(n) - n), n)
                links = _packed(found.pairs[rows], np.append(0, np.cumsum(sums[3])))
                yield pa.record_batch([batch.column(0).slice(at, to - at), *map(pa.array, sums), pa.array(digests, pa.string()), links],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, LINKED)


def _link_blocks(links: pa.BinaryArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of rows: the first one, the distinct pairs, each link as a number of one, and the bounds of each row's links."""
    for at in range(0, len(links), LINK_ROWS):
        rows = links.slice(at, LINK_ROWS)
        cuts = np.append(0, np.cumsum(pc.binary_length(rows).to_numpy().astype(np.int64))) // LINK.itemsize
        found = np.frombuffer(b"".join(rows.to_pylist()), dtype=LINK)
        pairs = pa.array((found["a"].astype(np.int64) << B_BITS) | found["b"]).dictionary_encode()
        yield at, pairs.dictionary.to_numpy(), pairs.indices.to_numpy(), cuts


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, n): rows of `linked` that hold each linked pair, one row for each pair and task that meets it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_aligners()
        pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for _, distinct, number, cuts in _link_blocks(batch.column(0)):
                row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                in_row = pc.unique(pa.array(row * len(distinct) + number)).to_numpy()
                pairs.append(distinct)
                counts.append(np.bincount(in_row % max(1, len(distinct)), minlength=len(distinct)))
                if sum(map(len, pairs)) > HELD_COUNTS:
                    keys, sums = _merged(pairs, counts)
                    pairs, counts = [keys], [sums]
                    if len(keys) > HELD_COUNTS // 2:
                        yield pa.record_batch({"pair": keys, "n": sums})
                        pairs, counts = [keys[:0]], [sums[:0]]
        keys, sums = _merged(pairs, counts)
        yield pa.record_batch({"pair": keys, "n": sums})

    return linked.select("links").mapInArrow(count, "pair long, n long")


def _summed(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x, dtype=np.int64) for x in table["counts"].to_pylist()], axis=0)
    return pa.table({"node": table["node"][:1], "part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def count_vector(partial: DataFrame, number: PerfectHash, leaves: int) -> np.ndarray:
    """The summed counts of `partial` (pair, n) as a vector indexed by `number`.

    Each of `leaves` tasks adds its rows to a vector of its own; vectors are then summed by eights.
    """
    shared = partial.sparkSession.sparkContext.broadcast(number)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        total = np.zeros(-(-index.size // VECTOR) * VECTOR, dtype=np.int64)
        leaf = 0
        for batch in batches:
            leaf = batch.column(2)[0].as_py() if batch.num_rows else leaf
            np.add.at(total, index(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        for part in range(len(total) // VECTOR):
            piece = total[part * VECTOR : (part + 1) * VECTOR]
            if piece.any():
                yield pa.record_batch({"node": pa.array([leaf], pa.int64()), "part": pa.array([part], pa.int64()),
                                       "counts": pa.array([piece.tobytes()], pa.binary())})

    schema = "node long, part long, counts binary"
    vectors = partial.coalesce(leaves).select("pair", "n", F.spark_partition_id().cast("long")).mapInArrow(add, schema)
    while leaves > 1:
        leaves = -(-leaves // FAN_IN)
        vectors = vectors.withColumn("node", F.expr(f"node div {FAN_IN}")).groupBy("node", "part").applyInArrow(_summed, schema)
    out = np.zeros(-(-number.size // VECTOR) * VECTOR, dtype=np.int64)
    for row in vectors.select("part", "counts").toLocalIterator():
        out[row["part"] * VECTOR : (row["part"] + 1) * VECTOR] += np.frombuffer(row["counts"], dtype=np.int64)
    return out[: number.size]


class PairTable:
    """Counts of pairs under their perfect hash, each with its key, and whether it is its a token's highest."""

    def __init__(self, pairs: np.ndarray, number: PerfectHash, counts: np.ndarray):
        self.number = number
        self.keys = np.zeros(len(pairs), dtype=np.uint32 if len(pairs) == 0 or pairs.max() < 1 << 32 else np.int64)
        self.keys[number(pairs)] = pairs
        self.counts = counts.astype(np.uint32) if len(counts) == 0 or counts.max() < 1 << 32 else counts
        a = (self.keys.astype(np.int64) >> B_BITS)
        highest = np.zeros(a.max() + 1 if len(a) else 0, dtype=np.int64)
        np.maximum.at(highest, a, counts)
        self.best = counts == highest[a]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count and whether it is its a token's highest; 0 and False for pairs that aren't here."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        here = self.keys[at] == pairs
        return np.where(here, self.counts[at].astype(np.int64), 0), here & self.best[at]


def _with_counts(linked: DataFrame, table: PairTable) -> DataFrame:
    shared = linked.sparkSession.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for at, distinct, number, cuts in _link_blocks(batch.column(6)):
                counts, best = (np.diff(np.append(0, np.cumsum(x[number], dtype=np.int64))[cuts]) for x in table.look_up(distinct))
                rows = batch.slice(at, len(cuts) - 1)
                yield pa.record_batch([*rows.columns[:5], pa.array(best), pa.array(counts), rows.column(5)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(look_up, ALIGNED)


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): tokens, groups and links, and how common its links are.

    `a_file` is a byte-level tokenizer's JSON file, `b_file` a SentencePiece model; both see the text
    after a space. n_best counts links that are the most frequent ones of their a token, ties included,
    count_sum adds up the documents that hold each link, groups_sha256 digests the groups' ids. A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and an empty digest. Repeated rows are
    documents of their own. No rows in, none out.

    Texts are aligned once. Counts are broadcast for up to `PAIRS_PER_PASS` pairs, and the stored links are
    read once for each such part. The vocabularies bound the number of pairs, and so of parts, at any size of corpus.
    """
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        files = a.read(), b.read()
    linked = stored(linked_documents(docs, *files), "token_alignment")
    partial = stored(pair_counts(linked), "token_alignment")
    pairs = stored(partial.select("pair").distinct(), "token_alignment")
    rows = partial.count()
    by_a = pairs.groupBy(F.shiftright("pair", B_BITS).alias("a")).count().orderBy("a").toPandas()
    total = by_a["count"].cumsum()
    part = ((total - by_a["count"]) // PAIRS_PER_PASS).to_numpy()  # an a token's pairs stay together
    found = None
    n_parts = 0
    for p in np.unique(part) if len(part) else [None]:
        own = by_a["a"][part == p] if p is not None else by_a["a"]
        low, high = (int(own.min()), int(own.max())) if len(own) else (0, -1)
        inside = F.shiftright("pair", B_BITS).between(low, high)
        keys = np.asarray(pairs.filter(inside).toArrow()["pair"], dtype=np.int64)
        number = PerfectHash(keys)
        counts = count_vector(partial.filter(inside), number, max(1, rows // max(1, int(total.iloc[-1]) if len(total) else 1)))
        one = _with_counts(linked, PairTable(keys, number, counts))
        found = one if found is None else found.unionByName(one)
        n_parts += 1
    if n_parts == 1:
        return found
    # equal rows come once from each part; their sums are shared out evenly among them
    fixed = [c for c in found.columns if c not in ("n_best", "count_sum")]
    merged = found.groupBy(*fixed).agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.expr(f"count(1) div {n_parts}").alias("rows"))
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        *[F.expr(f"{c} div rows").alias(c) if c not in fixed else F.col(c) for c in found.columns])


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents' tokens under the byte-level and the SentencePiece tokenizer in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
