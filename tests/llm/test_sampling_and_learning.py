"""The source mix against its targets, and the classifier against labels it hasn't seen."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from adsentry.llm.mixing import mix_sources, mixed_documents, source_targets
from adsentry.llm.quality_classifier import learn_quality, score_quality


def shared_out(sizes):
    """Share the total by weight, again and again, while a source is above three times its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    left, open_names, target = float(sum(sizes.values())), set(names), {}
    while open_names:
        total = sum(weights[s] for s in open_names)
        full = {s for s in open_names if left * weights[s] / total > 3 * sizes[s]}
        for s in full or open_names:
            target[s] = 3.0 * sizes[s] if full else left * weights[s] / total
        left -= sum(target[s] for s in full)
        open_names = open_names - full if full else set()
    return target


def test_source_targets(spark):
    sizes = {"b": 10, "a": 1000, None: 3, "é": 40, "z": 700, "": 0, "c": 5, "d": 900}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(shared_out(sizes))


@pytest.mark.parametrize("fixture", ["documents", "odd_docs"])
def test_mix_comes_to_its_targets(request, fixture):
    docs = request.getfixturevalue(fixture)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, target, largest = Counter(), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(map(repr, rows)) == sorted(map(repr, mix_sources(docs).collect()))


def test_mixed_documents_repeat_as_often_as_taken(documents):
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(documents).collect() if r["copies"]}
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == copies


def test_mix_of_equal_rows_large_ids_and_clashing_names(spark):
    large = 2**60 + 1
    rows = [(7, "a b c", "x", 1, 2)] * 30 + [(large, "d e", "x", 1, 2), (None, "f g", "x", 1, 2)] + [
        (100 + i, "h i j k", "y", 1, 2) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, _order int")
    planned = mix_sources(docs).collect()
    assert large in {r["doc_id"] for r in planned}
    expected = Counter()
    for r in planned:
        expected[r["doc_id"]] += r["copies"]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +expected
    assert mixed_documents(docs.limit(0)).count() == mix_sources(docs.limit(0)).count() == 0


def test_classifier_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    scores = score_quality(docs, learn_quality(docs, labels))
    rows = scores.filter("held_out").join(labels, "doc_id").select("quality", "score", "predicted").collect()
    good = np.array([r["quality"] for r in rows], bool)
    predicted = np.array([r["predicted"] for r in rows], bool)
    print("held out", len(rows), "kept of good", predicted[good].mean(), "kept of bad", predicted[~good].mean())
    assert predicted[good].mean() > 0.95 and predicted[~good].mean() < 0.25


def test_classifier_scores_odd_texts(odd_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_quality(odd_docs, learn_quality(odd_docs, none)).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
