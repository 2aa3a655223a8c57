"""Stages of the corpus pipeline: what they keep, also where ids repeat or are missing."""

from collections import Counter

import pytest

import corpus_pipeline


def words(name, n=80):
    return " ".join(f"{name}x{k}" for k in range(n))


@pytest.fixture()
def repeated(spark):
    """Copies, repeated rows, and rows without an id, good and bad."""
    rows = [(1, words("a")), (1, words("a")), (2, words("a")), (3, words("b")), (None, words("b")), (None, words("c")),
            (None, words("c")), (None, "too short"), (4, "short too"), (4, "short too"), (5, ""), (5, ""), (6, words("d")), (6, words("e"))]
    return spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")


def found(docs):
    return Counter((r["doc_id"], r["text"].split("x")[0]) for r in docs.collect())


def test_quality_stage_judges_each_row(spark, repeated):
    assert found(corpus_pipeline.keep_good(spark, repeated, "")) == Counter(
        {(1, "a"): 2, (2, "a"): 1, (3, "b"): 1, (None, "b"): 1, (None, "c"): 2, (6, "d"): 1, (6, "e"): 1})


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, repeated):
    assert found(corpus_pipeline.keep_distinct(spark, repeated, "")) == Counter(
        [(1, "a"), (3, "b"), (None, "c"), (None, "too short"), (4, "short too"), (5, ""), (6, "d"), (6, "e")])


def test_decontamination_and_mixing_treat_repeated_rows_alike(spark, repeated, tmp_path):
    spark.createDataFrame([(1, words("b", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.keep_clean(spark, repeated, str(tmp_path))
    assert found(clean) == Counter({k: n for k, n in found(repeated).items() if k[1] != "b"})
    # one source is taken once in full
    assert found(corpus_pipeline.mix(spark, clean, "")) == found(clean)


def test_quality_stage_takes_frequent_lines_out(spark):
    own = lambda i: f"{words(f'a{i}')}\n\n{words(f'b{i}')}\n"
    rows = [(i, f"\nHome  page\n{own(i)}All rights\n", "s") for i in range(30)] + [(100, f"home page\n{own(100)}", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_good(spark, docs, "").collect()} == {
        100: rows[30][1]} | {i: f"\n{own(i)}" for i in range(30)}


@pytest.mark.parametrize("stage", ["keep_good", "keep_distinct", "mix"])
def test_stages_leave_columns_with_names_of_their_own_alone(spark, repeated, stage):
    docs = repeated.selectExpr("*", "7 as _row", "8 as _kept", "9 as _copies", "10 as row")
    run = getattr(corpus_pipeline, stage)
    rows = run(spark, docs, "").collect()
    assert rows and all((r["_row"], r["_kept"], r["_copies"], r["row"]) == (7, 8, 9, 10) for r in rows)
    assert run(spark, docs.limit(0), "").columns == docs.columns and run(spark, docs.limit(0), "").count() == 0
