"""Connected components of an edge list of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.session import shared_dir


def ensure_checkpoint_dir(spark) -> None:
    """Let `checkpoint()` write to the shared folder, unless the session already has a folder for it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def both_ways(edges: DataFrame) -> DataFrame:
    turned = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.filter(F.col("a") != F.col("b")).select(F.inline(turned)).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, re-linked to the smallest node of its neighbourhood; larger nodes come first."""
    low = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(low, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def small_star(smaller: DataFrame) -> DataFrame:
    """Each node `a` and its smaller neighbours `b`, re-linked to the smallest of them."""
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    # the edge to the smallest neighbour stays, the others move to it
    moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
    return both_ways(smaller.join(low, "a").select(moved.alias("a"), F.col("m").alias("b")))


def are_stars(edges: DataFrame) -> bool:
    """Whether each node that has a smaller neighbour has no other one, so that all components are stars."""
    ends = edges.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return ends.filter("low < a and low < high").count() == 0


def component_roots(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, root) for every node (a or b) of the edges that isn't itself the smallest of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every component
    into a star around its smallest node in O(log^2 n) rounds, each a min-aggregate and a join
    over the edge list, so a node with many neighbours is combined map-side. Edges are
    checkpointed each round, until all components are stars.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = both_ways(edges.select("a", "b")).checkpoint()
    for _ in range(max_rounds):
        if are_stars(edges):
            return edges.filter(F.col("a") > F.col("b")).select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = small_star(large_star(edges)).checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
