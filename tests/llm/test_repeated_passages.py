import random
import re
from collections import Counter

import numpy as np
import pytest

from adsentry.llm import repeated_passages
from adsentry.llm.fm_index import FMIndex


def plain_removal(texts):
    """Look every window up among all others."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, key int, spans string").repartition(5)
    got = repeated_passages.remove_repeated_passages(docs).collect()
    want = [(r[0], *x) for r, x in zip(rows, plain_removal([r[1] for r in rows]))]
    assert Counter(map(tuple, got)) == Counter(want)
    return sum(r.n_removed > 0 for r in got)


@pytest.mark.parametrize("shard_stretches", [20_000, 40])
def test_passages_in_random_texts(spark, monkeypatch, shard_stretches):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", shard_stretches)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    some = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passages = [some(n) for n in (34, 35, 36, 60, 60, 200)]
    rows = []
    for i in range(150):
        words = some(draw.randrange(80))
        for _ in range(draw.randrange(4)):
            passage = list(draw.choice(passages))
            if draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "changed"
            words += passage[draw.randrange(5) :] + some(draw.randrange(40))
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200 + i, " ".join(some(20) + passages[3] + some(20))) for i in range(60)]
    assert check(spark, rows) > 50


def test_odd_texts(spark):
    from llm.conftest import ODD_TEXTS
    line = " ".join(f"v{i}" for i in range(34))
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 10_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(50, "x " * 34), (51, "y " * 36), (52, "a b " * 18), (53, "a b c " * 900), (54, line), (54, line),
             (55, line + " end"), (None, line + " end"), (56, line + " END"), (57, " ".join(["é"] * 40)), (None, None)]
    check(spark, rows)


def test_given_documents(spark, documents):
    assert check(spark, [(r.doc_id, r.text) for r in documents.collect()]) > 0


def test_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_counts_patterns():
    draw = np.random.default_rng(2)
    for symbols in (1, 2, 5, 70):
        text = draw.integers(0, symbols, 400)
        index, raw = FMIndex(np.append(text, symbols), 16), text.tolist()
        for size in (1, 2, 3, 9, 16):
            for at in draw.integers(0, 400 - size, 20):
                pattern = raw[at : at + size]
                low, high = index.start(np.array(pattern[-1:]))
                for x in reversed(pattern[:-1]):
                    low, high = index.extend(np.array([x]), low, high)
                assert high[0] - low[0] == sum(raw[i : i + size] == pattern for i in range(401 - size))
