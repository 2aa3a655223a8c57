import re
from collections import Counter, defaultdict
from itertools import permutations

from adsentry.llm import filter_audit

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(rows, labels):
    """Run all filters in all orders, document by document."""
    good = {i for i, q, _ in labels if i is not None and q == 1}
    toxic = {i for i, _, t in labels if i is not None and t == 1}
    ids = defaultdict(list)
    for i, text, _ in rows:
        if i is not None:
            ids[text or ""].append(i)
    found, shapley = {}, Counter()
    documents = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and min(ids[text]) < i}
        documents.append((i, lang or "", {k for k, v in fails.items() if v}))
    for part in {p for _, p, _ in documents}:
        own = [(i, f) for i, p, f in documents if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def check(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, mask int, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r[m] for m in MEASURES) for r in
           filter_audit.filter_interactions(docs, marks).collect()}
    assert got == plain_audit(rows, labels)
    return got


def test_equals_running_every_order(spark):
    fresh = [" ".join(f"w{k}x{i}" for i in range(120)) for k in range(4)]
    texts = [*fresh, fresh[0], fresh[0] + " #", "A" * 30 + fresh[1], "same words " * 80, "same words " * 80, "few WORDS",
             "few WORDS", None, "", "*", "a\x0bb\x0cc\x1fd " * 60, "Ünï cödé 漢字 " * 50]
    rows = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    rows += [(None, fresh[0], "en"), (None, fresh[0], "en"), (None, "new", None), (4, fresh[0], "de"), (0, fresh[0], "en"),
             (-5, fresh[2], "fr")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 16, 2)] + [(3, None, 1), (3, 1, None), (None, 1, 1), (99, 1, 1)]
    got = check(spark, rows, labels)
    assert len(got) == 4 * 600


def test_given_documents(spark, documents):
    import os
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "labels.parquet"))
    check(spark, [tuple(r) for r in documents.select("doc_id", "text", "lang").collect()],
          [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_intervals_cover_every_order_once():
    for mask in range(1, 32):
        ranks = sorted(r for m, _, a, b in filter_audit.removal_intervals() if m == mask for r in range(a, b))
        assert ranks == list(range(120))
