"""Mixing sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsentry.llm.tables import numbered, stored, unused_name, with_marks

#: Most copies of a document, and of a source's size. Marks of rows, which carry the copies, end at 3.
MOST_COPIES = 3
#: Documents that one task balances at once.
BLOCK_DOCUMENTS = 20_000

_SURE = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, weigh 1, 2, 3 and so on again. They share the size
    of all documents by weight, but none gets more than three times its own size; what that
    leaves over is shared among the others by weight until none is above. The common factor is
    found in one pass over the sources sorted by the factor at which each is full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    full = F.col("cap") / F.col("weight")
    by_full = everything.orderBy(full, F.col("rank"))
    before = by_full.rowsBetween(Window.unboundedPreceding, -1)
    after = by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = sources.withColumn("rank", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
    capped = ranked.withColumn("weight", (F.col("rank") - 1) % 3 + 1).withColumn("cap", MOST_COPIES * F.col("source_size"))
    factor = capped.withColumn("factor", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    ) / F.sum("weight").over(after))
    fits = F.when(F.col("factor") <= full + 1e-9, F.col("factor"))
    return factor.withColumn("factor", F.max(fits).over(everything)).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("factor") * F.col("weight")).alias("target"))


def flight(sizes: list[int], chances: list[float], draw: random.Random, last: bool) -> list[float]:
    """Move inclusion chances to 0 or 1 while their sum and their sum by size stay the same.

    Three open chances at a time move along the null-space of the two balancing constraints until
    one of them is settled (Deville and Tille, 2004). Up to two stay open; on the `last` call they
    land: they keep the size balance while they can, and the very last one is rounded.
    """
    chances = list(chances)
    group: list[int] = []

    def move(direction: list[float]) -> None:
        up = min((1 - chances[i]) / u if u > 0 else -chances[i] / u for i, u in zip(group, direction) if u)
        down = min(chances[i] / u if u > 0 else (chances[i] - 1) / u for i, u in zip(group, direction) if u)
        step = up if draw.random() * (up + down) < down else -down
        for i, u in zip(group, direction):
            chances[i] += step * u
            if chances[i] < _SURE or chances[i] > 1 - _SURE:
                chances[i] = float(round(chances[i]))
        group[:] = [i for i in group if 0 < chances[i] < 1]

    for k, chance in enumerate(chances):
        if 0 < chance < 1:
            group.append(k)
        while len(group) == 3:
            a, b, c = (sizes[i] for i in group)
            move([b - c, c - a, a - b] if (a, b) != (b, c) else [1, -1, 0])
    while last and len(group) == 2:
        a, b = (sizes[i] for i in group)
        move([b, -a] if a and b else [1, -1])
    if last and group:
        chances[group[0]] = float(chances[group[0]] >= 0.5)
    return chances


def _balance(last: bool, seed: int):
    def run(block: pa.Table) -> pa.Table:
        # large documents first, so that those left open, whose rounding shows, are small
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending"), ("order", "ascending")])
        draw = random.Random(f"{seed}/{block['order'][0]}/{len(block)}")
        chances = flight(block["size"].to_pylist(), block["chance"].to_pylist(), draw, last)
        return block.set_column(block.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return run


def _sampled(docs: DataFrame, seed: int) -> DataFrame:
    """The columns of `mix_sources` for `docs` (row, doc_id, text, source), and `row`."""
    job = "mixing"
    sizes = stored(docs.select(
        "row", F.col("doc_id").cast("long"), "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order")), job)
    targets = source_targets(sizes).select(F.col("source").alias("_source"), "source_size", "target")
    amount = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "base", F.floor(amount + _SURE)).withColumn("chance", F.greatest(F.lit(0.0), amount - F.col("base")))
    open_rows, settled = planned, None
    while True:
        counts = open_rows.groupBy("source").count().select(
            F.col("source").alias("_source"), F.ceil(F.col("count") / BLOCK_DOCUMENTS).alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 0) <= 1
        blocked = open_rows.join(counts, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
            "block", F.pmod("order", "blocks")).drop("_source", "blocks")
        moved = stored(blocked.groupBy("source", "block").applyInArrow(
            _balance(last, seed), blocked.schema).drop("block"), job)
        done = moved.filter("chance <= 0 or chance >= 1")
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        open_rows = moved.filter("chance > 0 and chance < 1")
    copies = (F.col("base") + F.col("chance")).cast("long")
    return settled.select("row", "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                          (F.col("size") * copies).alias("taken"))


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per row of `docs` (doc_id, text, source): size, source_size, target, copies and taken (size * copies).

    Size counts the words of the text; a null text has none. Each source's documents are all
    taken as often as its target allows in whole, and a balanced sample of them once more, so
    that the source's words and documents both come to its target. Equal input gives an equal
    sample. Repeated rows are sampled each on their own; null sources form one source. No rows in, none out.
    """
    return _sampled(docs.select(F.lit(0).alias("row"), "doc_id", "text", "source"), seed).drop("row")


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """`docs`, all columns, each row as often as the mix takes it; see `mix_sources`."""
    row, copies = unused_name(docs, "row"), unused_name(docs, "copies")
    keyed = numbered(docs, row, "mixing")
    taken = _sampled(keyed.select(F.col(row).alias("row"), "doc_id", "text", "source"), seed).filter(
        "copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copies))
    return with_marks(keyed, row, taken, copies, "mixing").filter(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
