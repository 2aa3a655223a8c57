import hashlib
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from adsentry.llm import token_alignment
from adsentry.llm.perfect_hash import PerfectHash
from llm.conftest import ODD_TEXTS

#: Texts that tokenizers cut in unusual places: runs of spaces, other white space, names of special tokens, marks, symbols.
CUTS = ["a  b   c \n d", " lead", "trail ", "trail  ", "\n", " ", "x  y　 z  q", "tab\tand \r\n end\n", "<|endoftext|> <s> </s>",
        "say ▁ mark", "it's we'll DON'T 'm 12 345,67", "👩‍👩‍👧 é ﬁ Ａ", "、 。 「漢字」 end", "a\x1d b\x1f c", "a​ b\x85 c", "word " * 9000]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """Encode whole texts and compare every token with every other one by its byte range."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_file, b_file = files()
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    aligned = []
    for text in texts:
        groups = []
        if text:
            want = (" " + text).encode()
            x, y = a.encode(" " + text, add_special_tokens=False), b.encode(text)
            offsets = np.cumsum([len(c.encode()) for c in " " + text]).tolist()
            byte = token_alignment._byte_of_character()
            sides = [(x.ids, [len(t) for t in x.tokens], bytes(byte[c] for t in x.tokens for c in t)),
                     (y, [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in y],
                      b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                               for i in y))]
            if sides[0][2] == sides[1][2] == want and offsets:
                ends = [np.cumsum(n).tolist() for _, n, _ in sides]
                both = sorted(set(ends[0]) & set(ends[1]))
                groups = [([], []) for _ in both]
                for k, (side, at) in enumerate(zip(sides, ends)):
                    for i, end in zip(side[0], at):
                        groups[bisect_left(both, end)][k].append(i)
        aligned.append(groups)
    counts = Counter(p for groups in aligned for p in {(i, j) for g in groups for i in g[0] for j in g[1]})
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    out = []
    for groups in aligned:
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("pairs_per_pass", [1 << 24, 300])
def test_equals_whole_texts(spark, documents, monkeypatch, pairs_per_pass):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", pairs_per_pass)
    texts = CUTS + ODD_TEXTS + [r.text for r in documents.select("text").limit(60 if pairs_per_pass > 300 else 0).collect()]
    texts += texts[:3]
    rows = [(i if i % 7 else None, t, 0, "x") for i, t in enumerate(texts)] + [(1, texts[1], 0, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, pair string").repartition(3)
    got = token_alignment.align_tokenizers(docs, *files()).collect()
    want = [(r[0], *x) for r, x in zip(rows, plain_alignment([r[1] for r in rows]))]
    assert Counter(map(tuple, got)) == Counter(want)


def test_texts_are_encoded_once(spark, documents, scratch):
    docs = documents.select("doc_id", "text").limit(20)
    calls = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    rows = token_alignment.align_tokenizers(docs.mapInArrow(seen, docs.schema), *files()).collect()
    assert len(rows) == calls.value == 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs, *files()).collect() == []


def test_counts_sum_in_a_tree(spark):
    keys = np.arange(0, 900_000, 9)
    rows = spark.range(0, 900_000, 9, numPartitions=40).selectExpr("id as pair", "id % 5 as n")
    rows = rows.unionByName(rows)
    number = PerfectHash(keys)
    total = token_alignment.count_vector(rows, number, 70)
    assert (total[number(keys)] == keys % 5 * 2).all()


def test_perfect_hash_is_minimal():
    draw = np.random.default_rng(3)
    for n in (0, 1, 2, 63, 64, 65, 200_000):
        keys = np.unique(draw.integers(0, 1 << 40, n))
        assert np.array_equal(np.sort(PerfectHash(keys)(keys)), np.arange(len(keys)))
        assert (PerfectHash(keys)(keys + (1 << 41)) < max(1, len(keys))).all()
