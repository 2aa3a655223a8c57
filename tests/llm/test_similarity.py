"""Groups of near-duplicates against all pairs compared by brute force."""

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest

from adsentry.llm import linking, near_lines
from adsentry.llm.near_documents import near_duplicates
from adsentry.llm.near_lines import drop_lines, near_duplicate_lines


def edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def chained(pairs, ids):
    """Smallest id reachable over the pairs, by id."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_documents_match_brute_force(spark):
    draw = random.Random(5)
    texts = []
    for family in range(12):
        base = [f"f{family}w{draw.randrange(400)}" for _ in range(240)]
        texts += [" ".join(edited(base, draw.choice([0, 0, 1, 2, 4, 8, 12, 30]), draw)) for _ in range(12)]
    texts += [f"short text number {i}" for i in range(300)]
    draw.shuffle(texts)
    bags = []
    for text in texts:
        words = text.split()
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    seen = Counter(s for bag in bags for s in bag)
    weight = {s: 1 - log(max(0.05, n / len(bags))) for s, n in seen.items()}
    holders = defaultdict(set)
    for i, bag in enumerate(bags):
        for s in bag:
            holders[s].add(i)
    sure, possible = [], []
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        shared = sum(min(bags[a][s], bags[b][s]) * weight[s] for s in bags[a].keys() & bags[b].keys())
        total = sum(n * weight[s] for bag in (bags[a], bags[b]) for s, n in bag.items())
        similarity = shared / (total - shared)
        # the operator counts documents in cells, which moves a weight a little
        sure += [(a, b)] * (similarity >= 0.81)
        possible += [(a, b)] * (similarity >= 0.79)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    got = {r["doc_id"]: r["class_id"] for r in rows}
    most = chained(possible, got)
    assert len(got) == len(rows) == len(texts)
    assert all(most[i] == most[c] and c <= i for i, c in got.items())
    lost = [1 for a, b in sure if got[a] != got[b]]
    assert len(lost) <= 0.01 * len(sure) and len(sure) > 100
    assert {r["doc_id"] for r in rows if r["kept"]} == set(got.values())


def test_large_group_of_loose_copies_matches_brute_force(spark, monkeypatch):
    """Copies around the threshold share buckets with everyone, but link to few."""
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 150)
    draw = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    texts = sorted({" ".join(edited(base, draw.choice([2, 3, 3, 4, 5, 6, 8]), draw)) for _ in range(900)})
    bags = [{tuple(w[i : i + 5]) for i in range(146)} for w in map(str.split, texts)]
    alike = [(a, b) for b in range(len(bags)) for a in range(b) if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])]
    root = list(range(len(texts)))
    for _ in range(12):
        for a, b in alike:
            root[a] = root[b] = min(root[a], root[b])
    # other texts keep the weight of all shingles the same, so that plain Jaccard similarity decides
    others = [(10_000 + i, f"other text {i}") for i in range(20 * len(texts))]
    rows = near_duplicates(spark.createDataFrame([*enumerate(texts), *others], "doc_id long, text string")).collect()
    got = {r["doc_id"]: r["class_id"] for r in rows}
    assert all(got[i] == i for i, _ in others)
    assert len({root[i] for i in range(len(texts))}) > 100
    assert sum(got[i] != root[i] for i in range(len(texts))) <= 0.01 * len(texts)


def test_block_of_copies_gives_fewer_links_than_members():
    n = 60
    texts = pa.table({"left": [True] * n, "right": [True] * n, "id": range(n), "g": range(n), "text": ["same"] * (n - 1) + ["other"]})
    occurrences = lambda column: (np.arange(n), np.array([len(t) for t in column.to_pylist()], np.uint64), np.ones(n))
    links = linking.alike_in_block(occurrences, 0.8)(texts).to_pylist()
    assert len(links) == n - 2
    assert set(chained([(r["a"], r["b"]) for r in links], range(n - 1)).values()) == {0}


def test_near_documents_with_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sum(r["kept"] for r in rows if r["doc_id"] == 6) == 1
    assert all(r["kept"] for r in rows if r["doc_id"] != 6)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_near_lines_match_brute_force(spark):
    draw = random.Random(6)
    lines = ["", "  ", "tiny", "Tiny ", "abc"]
    for family in range(25):
        base = [f"{draw.choice('abcdefgh')}{family}{draw.choice(['on', 'er', 'ing'])}{k}" for k in range(30)]
        lines += [" ".join(edited(base, draw.choice([0, 1, 1, 2, 6]), draw)) for _ in range(8)]
    for phrase in range(20):
        words = " ".join(f"{draw.choice('abcdefgh')}p{phrase}k{k}" for k in range(20))
        lines += [" ".join([words] * times) for times in (1, 2, 3)]
    draw.shuffle(lines)
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(len(lines) // 5)] + [(999, None)],
                                 "doc_id long, text string")
    places = {(i // 5, i % 5): line.strip(" ").lower() for i, line in enumerate(lines) if line.strip(" ")}
    sets = {p: {t[i : i + 8] for i in range(max(1, len(t) - 7))} for p, t in places.items()}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = chained(links, sets)
    verdicts = near_duplicate_lines(docs)
    rows = {(r["doc_id"], r["line_no"]): r for r in verdicts.collect()}
    assert rows.keys() == places.keys()
    assert sum(rows[a]["class_id"] != rows[b]["class_id"] for a, b in links) <= 0.02 * len(links)
    first = {}
    for p in sorted(rows):
        assert root[p] == root[first.setdefault(rows[p]["class_id"], p)]
        assert rows[p]["kept"] == (first[rows[p]["class_id"]] == p)
    left = {r["doc_id"]: r["text"] for r in drop_lines(docs, verdicts).collect()}
    kept = lambda d: [lines[d * 5 + k] for k in range(5) if (d, k) not in rows or rows[d, k]["kept"]]
    assert left == {999: None} | {d: "\n".join(kept(d)) for d in range(len(lines) // 5)}


def test_lines_are_signed_with_the_size_of_their_shingle_set():
    """Sizes let pairs that can't be similar be left out before their texts are compared."""
    draw = random.Random(7)
    lines = ["".join(draw.choices("abé漢😀 ", k=draw.choice([1, 2, 7, 8, 9, 10, 40]))) for _ in range(2000)] + ["x " * 30_000]
    sets = [{line[i : i + 8] for i in range(max(1, len(line) - 7))} for line in lines]
    (signed,) = near_lines._sign([pa.record_batch({"id": pa.array(range(len(lines))), "text": pa.array(lines)})])
    assert signed["size"].to_pylist() == [len(s) for s in sets]
    bands = {}
    assert all(bands.setdefault(line, band) == band for line, band in zip(lines, signed["bands"].to_pylist()))


@pytest.mark.parametrize("empty", [False, True])
def test_near_lines_with_odd_rows(odd_docs, empty):
    rows = near_duplicate_lines(odd_docs.limit(0) if empty else odd_docs).collect()
    assert sum(r["doc_id"] == 6 for r in rows) == (0 if empty else 120)
