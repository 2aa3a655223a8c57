"""Groups of similar items from hash buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.llm.tables import in_cells, stored
from adsentry.llm.words import distinct
from adsentry.operators.graph import component_roots

#: Rounds in which each item is compared with the leader of one of its buckets only.
LEADER_ROUNDS = 2
#: Pairs for each bucket row that are compared one by one; buckets with more are compared in blocks.
PAIRS_PER_ROW = 2
#: Members and text length that a block of a large bucket holds on average.
BLOCK_MEMBERS, BLOCK_CHARS = 1000, 2_000_000
#: Links that a task joins into groups at once.
LINKS_AT_ONCE = 1 << 20


def shared_buckets(members: DataFrame, job: str) -> DataFrame:
    """Rows of (bucket long, id long) in buckets that hold at least two different ids."""
    shared = stored(
        members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .filter("low < high").select("bucket"), job)
    rest = in_cells(members, "bucket", shared, "bucket")
    return stored(rest.join(shared, "bucket", "left_semi").distinct(), job)


def _pairs_left(grouped: DataFrame) -> DataFrame:
    """Per bucket: its rows, its pairs of members in different groups, and its largest group."""
    return grouped.groupBy("bucket", "g").count().groupBy("bucket").agg(
        F.sum("count").alias("rows"), F.max_by("g", "count").alias("main"),
        ((F.pow(F.sum("count"), 2) - F.sum(F.pow("count", F.lit(2)))) / 2).alias("pairs"))


def with_texts(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """`pairs` (a, b) with the columns of both sides from `bodies` (id, text and others), as text_a and text_b; few other texts are moved."""
    columns = [c for c in bodies.columns if c != "id"]
    side = lambda name: in_cells(bodies, "id", pairs, name).select(
        F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", *[f"{c}_{name}" for c in columns for name in "ab"])


def block_pairs(members: DataFrame, large: DataFrame, bodies: DataFrame) -> DataFrame:
    """Rows (bucket, i, j, left, right, id, g, text) that bring each pair of blocks of a large bucket together.

    On the left stand the members outside the bucket's largest group, on the right all members, so
    members of the largest group never meet each other, and a few outsiders cost one pass over the
    bucket. A member that stands on both sides of a pair of blocks is sent once. Texts join last.
    """
    placed = members.join(large, "bucket").withColumn("outside", F.col("g") != F.col("main"))
    blocks = lambda part: F.ceil(F.greatest(
        F.count(F.when(part, 1)) / BLOCK_MEMBERS, F.sum(F.when(part, F.col("chars")).otherwise(0)) / BLOCK_CHARS,
        F.lit(1e-9))).cast("int")
    sizes = placed.join(bodies.select("id", F.length("text").alias("chars")), "id").groupBy("bucket").agg(
        blocks(F.col("outside")).alias("n0"), blocks(F.lit(True)).alias("n1"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    dealt = placed.join(sizes, "bucket").withColumn("own0", own("n0")).withColumn("own1", own("n1"))
    cell = lambda i, j, left, right: F.struct(i.alias("i"), j.alias("j"), left.alias("left"), right.alias("right"))
    in_row = F.transform(F.sequence(F.lit(0), F.col("n1") - 1), lambda j: cell(
        F.col("own0"), j, F.lit(True), j == F.col("own1")))
    in_column = F.transform(F.sequence(F.lit(0), F.col("n0") - 1), lambda i: cell(
        i, F.col("own1"), F.lit(False), F.lit(True)))
    cells = F.when(F.col("outside"), F.concat(in_row, F.filter(in_column, lambda c: c["i"] != F.col("own0")))).otherwise(in_column)
    return dealt.select("bucket", F.inline(cells), "id", "g").join(bodies, "id")


def alike_in_block(occurrences: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
                   similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the two sides of a pair of blocks, and gives links (a, b) that join all groups with similar members.

    There are fewer of these links than groups, however many members are alike. They lead from group to group.
    `occurrences` takes texts and returns text number, key and weight of everything that they can share.
    """
    def compare(block: pa.Table) -> pa.Table:
        sides = [block.filter(block[side]) for side in ("left", "right")]
        if not all(side.num_rows for side in sides):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        found = [occurrences(side["text"].combine_chunks()) for side in sides]
        sums = [np.bincount(text, mass, side.num_rows) for (text, _, mass), side in zip(found, sides)]
        both = np.intersect1d(distinct(found[0][1]), distinct(found[1][1]), assume_unique=True)
        columns = []
        for text, key, mass in found:
            at = np.minimum(np.searchsorted(both, key), max(0, len(both) - 1))
            hit = np.flatnonzero(both[at] == key) if len(both) else np.zeros(0, np.int64)
            hit = hit[np.argsort(at[hit], kind="stable")]
            columns.append((at[hit], text[hit], mass[hit]))
        shared = np.zeros((sides[0].num_rows, sides[1].num_rows))
        for low in range(0, len(both), 1024):
            tables = []
            for (column, text, mass), side in zip(columns, sides):
                part = slice(*np.searchsorted(column, [low, low + 1024]))
                table = np.zeros((side.num_rows, 1024))
                table[text[part], column[part] - low] = np.sqrt(mass[part])
                tables.append(table)
            shared += tables[0] @ tables[1].T
        g, h = (side["g"].to_numpy() for side in sides)
        alike = (shared >= similarity * (sums[0][:, None] + sums[1] - shared) - 1e-9) & (g[:, None] != h)
        i, j = np.nonzero(alike)
        return pa.Table.from_batches([_stars(g[i], h[j])])
    return compare


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links (a, b) from each node to the smallest one that the given links lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        one, other = root[left], root[right]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[moved], "b": nodes[root[moved]]})


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    ends = lambda: [np.concatenate([batch.column(side).to_numpy() for batch in held]) for side in (0, 1)]
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= LINKS_AT_ONCE:
            yield _stars(*ends())
            held, rows = [], 0
    if rows:
        yield _stars(*ends())


def _components(links: DataFrame) -> DataFrame:
    """(node, root) of the components of `links` (a, b).

    Each task first replaces its own links by stars, of which there are never more. That saves most rounds
    over all links: few links meet in one task, and many leave only the paths between tasks.
    """
    return component_roots(links.select("a", "b").repartition("a").mapInArrow(_shortened, "a long, b long"))


def _joined(roots: DataFrame | None, links: DataFrame, job: str) -> DataFrame:
    """(node, root) of the groups after `links` between their members; only the groups they touch are worked on."""
    if roots is None:
        return _components(links)
    of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    merged = _components(between)
    moved = roots.join(merged.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left").select(
        "node", F.coalesce("top", "root").alias("root"))
    return stored(moved.unionByName(merged), job)


def link_groups(buckets: DataFrame, similar: Callable[[DataFrame], DataFrame],
                similar_in_blocks: Callable[[DataFrame, DataFrame], DataFrame], job: str) -> DataFrame:
    """(node, root) of the groups that links between bucket mates form; ids without a link are left out.

    `buckets` comes from `shared_buckets`; `similar` takes pairs (a, b) and returns those that are
    similar enough. In each leader round an id is compared only with the leader of one bucket, the
    largest one where it is still apart from the leader, so a group of copies that shares many
    buckets is settled in one of them first. What then remains apart in a bucket is compared
    pair by pair, so that no link is lost that could still join two groups. The groups are
    those that all pairs of each bucket would give.

    `similar_in_blocks` takes the members (bucket, id, g) and the large buckets (bucket, main)
    and returns links between different groups g.
    """
    roots = None
    for turn in range(LEADER_ROUNDS + 1):
        grouped = buckets if roots is None else buckets.join(
            roots.withColumnRenamed("node", "id"), "id", "left")
        grouped = grouped.select("bucket", "id", (F.col("id") if roots is None else F.coalesce("root", "id")).alias("g"))
        if turn < LEADER_ROUNDS:
            leader = F.min_by(F.struct(F.col("id").alias("leader"), F.col("g").alias("leader_g")), F.xxhash64("id", "bucket", F.lit(turn)))
            apart = grouped.groupBy("bucket").agg(
                F.min("g").alias("low"), F.max("g").alias("high"), F.count(F.lit(1)).alias("rows"), leader.alias("first"))
            led = grouped.join(apart.filter("low < high").select("bucket", "rows", "first.*"), "bucket").filter("g != leader_g")
            pairs = led.groupBy(F.col("id").alias("a")).agg(F.max_by("leader", F.struct("rows", "bucket")).alias("b"))
            found = stored(similar(stored(pairs, job)), job)
        else:
            grouped = stored(grouped, job)
            apart = stored(_pairs_left(grouped).filter("pairs > 0"), job)
            is_large = (F.col("rows") > BLOCK_MEMBERS // 10) & (F.col("pairs") > PAIRS_PER_ROW * F.col("rows"))
            in_blocks = similar_in_blocks(grouped, apart.filter(is_large).select("bucket", "main"))
            left = grouped.join(apart.filter(~is_large).select("bucket"), "bucket", "left_semi")
            right = left.select("bucket", F.col("id").alias("id2"), F.col("g").alias("g2"))
            pairs = left.join(right, "bucket").filter("id < id2 and g != g2").select(
                F.col("id").alias("a"), F.col("id2").alias("b")).distinct()
            found = stored(similar(stored(pairs, job)).unionByName(in_blocks), job)
        if not found.isEmpty():
            roots = _joined(roots, found, job)
    return roots if roots is not None else buckets.select(F.col("id").alias("node"), F.col("id").alias("root")).limit(0)
