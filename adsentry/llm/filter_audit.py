"""How document filters interact: what each removes first, last or in vain, in every order they could run in.

Every document has a mask of the filters it fails. In a given order it is removed by the first of
these, so the orders in which one filter removes it at one step are those that begin with filters it
passes, followed by that one. Orders with the same beginning are neighbours in lexicographic order,
so each such beginning is one interval of ranks. Counts are added where an interval begins, taken
off where it ends, and running sums over the ranks give the table: work grows with masks and
intervals, not with documents times orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"

_SPACE = r"[\x20\x09-\x0D]+"


def first_rank(prefix: str, filters: str = FILTERS) -> int:
    """Lexicographic rank of the first order of `filters` that begins with `prefix` (its Lehmer code, padded by zeros)."""
    left, rank = sorted(filters), 0
    for letter in prefix:
        rank += left.index(letter) * factorial(len(left) - 1)
        left.remove(letter)
    return rank


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """(mask, step, from, to): the ranks [from, to) of orders in which a document failing `mask` goes at `step`.

    Bit i of a mask stands for the i-th filter.
    """
    found = []
    for mask in range(1, 1 << len(filters)):
        fails = [f for i, f in enumerate(filters) if mask >> i & 1]
        passes = [f for f in filters if f not in fails]
        for before in range(len(passes) + 1):
            span = factorial(len(filters) - before - 1)
            for passed in permutations(passes, before):
                for f in fails:
                    start = first_rank("".join(passed) + f, filters)
                    found.append((mask, before + 1, start, start + span))
    return found


def _failed(text: Column) -> Column:
    """Mask of the filters that a text fails by itself (all but the last, which looks at other documents)."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    tests = [
        F.size(words) < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part (language, null as '') and mask of failed filters.

    Copies are found by 128 bits of hash. The first of equal texts, by doc_id, is no copy; a row
    without doc_id has no place in that order and is no copy either. Rows of one doc_id with equal texts
    stand or fall together. Equal texts are counted before they are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    # labels have salt 0; rows without an id match none and are dealt out by their texts
    flagged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        _failed(text).alias("mask"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
    ).withColumn("salt", F.when(F.col("doc_id").isNull(), F.pmod("h1", F.lit(4096))).otherwise(F.lit(0)))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("salt")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    texts = ["h1", "h2", "part", "mask", "good", "toxic"]
    rows = flagged.join(marks, ["doc_id", "salt"], "left").fillna(False, ["good", "toxic"])
    by_id = rows.groupBy("doc_id", "salt", *texts).agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy(*texts).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first_id"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"))
    own = F.col("first_id") == F.min("first_id").over(Window.partitionBy("h1", "h2"))
    split = by_text.withColumn("kept", F.col("n_without_id") + F.when(own, F.col("n_first")).otherwise(0)).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("kept").alias("n")),
            F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - F.col("kept")).alias("n")),
        )).alias("x")).select("part", "good", "toxic", "x.*")
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))


def removal_table(counts: DataFrame) -> DataFrame:
    """Per part, order of all filters and step: what the step's filter removes, and what it would without the others.

    `counts` is a result of `failure_counts`. Columns: part, filter_order, step, kept (after the step),
    removed, redundant (fail the filter but went earlier), unique_fails (fail no other filter),
    good_lost and toxic_lost (of those removed), and shapley (removed by the filter over all orders).
    """
    spark, n = counts.sparkSession, len(FILTERS)
    measures = ["n", "n_good", "n_toxic"]
    spans = spark.createDataFrame(removal_intervals(), "mask int, step int, start int, stop int")
    steps = spark.createDataFrame(
        [(r, k + 1, "".join(o), f) for r, o in enumerate(permutations(FILTERS)) for k, f in enumerate(o)],
        "rank int, step int, filter_order string, filter string")
    fails = [(F.col("mask").bitwiseAND(F.lit(1 << i)) > 0, F.col("mask") == 1 << i) for i in range(n)]
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.map_from_arrays(F.array(*map(F.lit, FILTERS)), F.array(*[
            F.struct(F.sum(F.when(any_, F.col("n")).otherwise(0)).alias("fails"),
                     F.sum(F.when(only, F.col("n")).otherwise(0)).alias("alone")) for any_, only in fails])).alias("by_filter"))
    ends = counts.join(F.broadcast(spans), "mask").select("part", "step", F.explode(F.array(
        F.struct(F.col("start").alias("rank"), *measures),
        F.struct(F.col("stop").alias("rank"), *[(-F.col(m)).alias(m) for m in measures]))).alias("x"))
    ends = ends.select("part", "step", "x.*")
    every = counts.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"),
        *[F.lit(0).cast("long").alias(m) for m in measures])
    changes = ends.unionByName(every).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures])
    up_to = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.select("part", "step", "rank", *[F.sum(m).over(up_to).alias(m) for m in measures])
    named = removed.join(F.broadcast(steps), ["rank", "step"]).join(totals, "part")
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    of_filter = F.col("by_filter")[F.col("filter")]
    return named.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("n").alias("removed"),
        (of_filter["fails"] - F.col("n")).alias("redundant"), of_filter["alone"].alias("unique_fails"),
        F.col("n_good").alias("good_lost"), F.col("n_toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`removal_table` of `docs` (doc_id, text, lang) with `labels` (doc_id, quality, toxic); nothing for no documents.

    Other columns are ignored. A null text is empty. A document is good or toxic if any of its labels says so.
    """
    return removal_table(failure_counts(docs, labels))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter interactions over all documents, by language."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
