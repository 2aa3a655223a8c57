"""Marks of rows and the prefilter: what they return, and that texts aren't moved for them."""

from pyspark.sql import functions as F

import corpus_pipeline
from adsentry.llm.tables import in_cells, numbered, with_marks


def test_each_row_gets_its_mark(spark):
    docs = numbered(spark.range(0, 1000, 1, 7).withColumnRenamed("id", "doc_id"), "row", "tests")
    marks = docs.filter("doc_id % 5 != 0").select("row", (F.col("doc_id") % 4).alias("mark"))
    found = with_marks(docs, "row", marks, "mark", "tests").collect()
    assert sorted((r["doc_id"], r["mark"]) for r in found) == [(i, i % 4 if i % 5 else 0) for i in range(1000)]


def test_prefilter_keeps_all_keys_and_few_other_rows(spark):
    # numbers as Spark gives them to rows: the low bits repeat in each partition
    ids = spark.range(0, 200_000, 1, 20).select(F.monotonically_increasing_id().alias("id"), F.col("id").alias("n"))
    keys = ids.filter("n % 10 = 0").select("id")
    left = in_cells(ids, "id", keys, "id")
    assert left.filter("n % 10 = 0").count() == 20_000
    assert left.count() < 21_000


def test_stages_do_not_shuffle_texts_to_drop_or_repeat_documents(spark):
    """With more changed documents than a broadcast of their numbers would hold, but not of their marks."""
    text = F.when(F.col("id") % 2 == 0, "too short").otherwise(
        F.concat_ws(" ", *[F.concat(F.lit(f"w{k}x"), F.col("id")) for k in range(60)]))
    docs = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "24k")
    try:
        for stage in (corpus_pipeline.keep_good, corpus_pipeline.mix):
            plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
