"""Identity stitching: device-person edges from the newest graph snapshot, one person per device and
one partner key per person by a seeded md5 order, and connected identity clusters.

The graph is one hop from device to person, so stitching needs only joins:
the log is semi-joined down to the devices it contains before any per-device
pick, and the picks are min-aggregates that Spark combines map-side, so a
device shared by many people does not land whole in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.functions.exprs import md5_pick_key, safe_div, strip_space
from adsentry.operators.graph import component_roots

PICK_SEED = "42"
SNAPSHOT_LEVELS = ["snapshot_year", "snapshot_month", "snapshot_day", "snapshot_hour"]
DEVICE_COLUMNS = ["request_duid_sha256", "most_associated_duid_sha256"]


def newest_snapshot_key(graph: DataFrame, levels: list[str] = SNAPSHOT_LEVELS) -> tuple | None:
    """The newest (year, month, day, hour), compared as numbers level by level. Reads only those columns."""
    row = graph.agg(F.max(F.struct(*[F.col(c).cast("long") for c in levels])).alias("k")).first()
    return None if row["k"] is None else tuple(row["k"])


def latest_snapshot(graph: DataFrame, levels: list[str] = SNAPSHOT_LEVELS) -> DataFrame:
    """Rows of the newest snapshot only, as (luid, duids); the snapshot filter is pushed into the scan."""
    key = newest_snapshot_key(graph, levels)
    if key is None:
        return graph.select("luid", "duids").limit(0)
    cond = F.lit(True)
    for c, v in zip(levels, key):
        cond = cond & (F.col(c) == F.lit(v))
    return graph.filter(cond).select("luid", "duids")


def crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct (luid, partner_id) pairs with both values present, kept as stored."""
    return crosswalk.filter(F.col("luid").isNotNull() & F.col("partner_id").isNotNull()).select(
        "luid", "partner_id"
    ).distinct()


def log_devices(log: DataFrame, columns: list[str] = DEVICE_COLUMNS) -> DataFrame:
    """Distinct non-blank device ids of the log, from both device columns, as stored."""
    dev = log.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("duid"))
    return dev.filter(F.col("duid").isNotNull() & (strip_space("duid") != "")).distinct()


def graph_edges(snapshot: DataFrame) -> DataFrame:
    """(duid, luid) for every trimmed, non-blank device id of each person."""
    exploded = snapshot.select("luid", F.explode("duids").alias("d")).select(
        strip_space(F.col("d.id")).alias("duid"), "luid"
    )
    return exploded.filter(F.col("duid").isNotNull() & (F.col("duid") != ""))


def identity_edges(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct device-person edges for the devices that the log contains."""
    return graph_edges(snapshot).join(log_devices(log), "duid", "left_semi").distinct()


def device_person(edges: DataFrame, seed: str = PICK_SEED) -> DataFrame:
    """(duid, luid): one person per device, the one with the smallest md5(seed|duid|luid)."""
    best = F.min(F.struct(md5_pick_key(seed, "duid", "luid").alias("k"), F.col("luid").alias("luid")))
    return edges.groupBy("duid").agg(best.alias("b")).select("duid", F.col("b.luid").alias("luid"))


def spread_missing_keys(key: Column, salt: Column) -> Column:
    """A join key that leaves real keys alone and gives NULL or blank ones a per-row value that can never
    match (it starts with a NUL character), so rows without a key spread over all shuffle partitions instead
    of piling into one."""
    missing = key.isNull() | (strip_space(key) == "")
    return F.when(missing, F.concat(F.lit("\u0000"), F.xxhash64(salt).cast("string"))).otherwise(key)


def stitch(log: DataFrame, persons: DataFrame, salt: str = "auction_id") -> DataFrame:
    """Adds matched_luid (request device first, then the most-associated device) and its source column."""
    req = persons.select(F.col("duid").alias("_req_duid"), F.col("luid").alias("_req_luid"))
    assoc = persons.select(F.col("duid").alias("_as_duid"), F.col("luid").alias("_as_luid"))
    keyed = log.withColumns({
        "_req_key": spread_missing_keys(F.col("request_duid_sha256"), F.col(salt)),
        "_as_key": spread_missing_keys(F.col("most_associated_duid_sha256"), F.col(salt)),
    })
    out = keyed.join(req, keyed["_req_key"] == req["_req_duid"], "left")
    out = out.join(assoc, out["_as_key"] == assoc["_as_duid"], "left").drop("_req_key", "_as_key")
    source = (
        F.when(F.col("_req_luid").isNotNull(), F.lit("request_duid_sha256"))
        .when(F.col("_as_luid").isNotNull(), F.lit("most_associated_duid_sha256"))
    )
    return out.withColumns(
        {"matched_luid": F.coalesce("_req_luid", "_as_luid"), "luid_match_source": source}
    ).drop("_req_duid", "_req_luid", "_as_duid", "_as_luid")


def partner_key_pick(stitched: DataFrame, pairs: DataFrame, seed: str = PICK_SEED) -> DataFrame:
    """(luid, partner_id, key_count) for matched persons with at least one partner key."""
    matched = stitched.select(F.col("matched_luid").alias("luid")).filter(F.col("luid").isNotNull()).distinct()
    keys = pairs.join(matched, "luid", "left_semi")
    best = F.min(F.struct(md5_pick_key(seed, "luid", "partner_id").alias("k"), F.col("partner_id").alias("p")))
    return keys.groupBy("luid").agg(best.alias("b"), F.count(F.lit(1)).alias("key_count")).select(
        "luid", F.col("b.p").alias("partner_id"), "key_count"
    )


def identity_collisions(edges: DataFrame) -> DataFrame:
    """Share of devices with one person or several, and the largest fan-out."""
    per_device = edges.groupBy("duid").agg(F.count_distinct("luid").alias("people"))
    agg = per_device.agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("people") == 1).alias("single_person_devices"),
        F.count_if(F.col("people") >= 2).alias("multi_person_devices"),
        F.coalesce(F.max("people"), F.lit(0)).cast("bigint").alias("max_people_per_device"),
    )
    return agg.select(
        "devices", "single_person_devices", "multi_person_devices",
        safe_div("single_person_devices", "devices").alias("single_person_share"),
        safe_div("multi_person_devices", "devices").alias("multi_person_share"),
        "max_people_per_device",
    )


def match_rate_by_campaign(stitched: DataFrame) -> DataFrame:
    agg = stitched.groupBy("advertiser_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("matched_luid").alias("matched_rows"),
        F.count_if(F.col("luid_match_source") == "request_duid_sha256").alias("request_matched_rows"),
    )
    return agg.withColumn("match_rate", F.col("matched_rows") / F.col("row_count"))


def person_reach_frequency(stitched_won: DataFrame) -> DataFrame:
    agg = stitched_won.groupBy("line_item_id").agg(
        F.count_distinct("matched_luid").alias("people"),
        F.count_distinct("uniq_imp_id").alias("users"),
        F.count(F.lit(1)).alias("impressions"),
        F.count("matched_luid").alias("matched_impressions"),
    )
    return agg.withColumn("people_frequency", safe_div("matched_impressions", "people"))


def fill_rates(rows: DataFrame) -> DataFrame:
    """Rows with a person and with a partner key, and their shares."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("matched_luid").alias("rows_with_luid"),
        F.count("partner_id").alias("rows_with_partner_id"),
    )
    return agg.select(
        "total_rows", "rows_with_luid", (F.col("total_rows") - F.col("rows_with_luid")).alias("rows_without_luid"),
        safe_div("rows_with_luid", "total_rows").alias("luid_fill_rate"),
        "rows_with_partner_id", safe_div("rows_with_partner_id", "total_rows").alias("partner_fill_rate"),
    )


def _star_edges(snapshot: DataFrame) -> DataFrame:
    """Undirected person-device edges as (a, b) over one node space, both directions.

    Person nodes sort before device nodes ('0' + luid < '1' + duid), so the
    smallest node of a component is its smallest person.
    """
    edges = graph_edges(snapshot).distinct()
    person = F.concat(F.lit("0"), F.col("luid"))
    device = F.concat(F.lit("1"), F.col("duid"))
    one_way = edges.select(person.alias("a"), device.alias("b"))
    return one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))


def identity_clusters(snapshot: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of the person-device graph; cluster_id is the smallest luid of each.

    Persons are linked to their devices, never to each other, so a device shared by many
    persons makes no pairs of persons.
    """
    edges = _star_edges(snapshot)
    leaf = component_roots(edges.filter(F.col("a") < F.col("b")), max_rounds)
    persons = snapshot.select("luid").distinct()
    nodes = persons.select(F.concat(F.lit("0"), F.col("luid")).alias("node"), "luid")
    labelled = nodes.join(leaf, "node", "left").select(
        "luid", F.coalesce("root", "node").alias("root"))
    device_nodes = _star_edges(snapshot).filter(F.col("a").startswith("1")).select(
        F.col("a").alias("node")).distinct()
    device_roots = device_nodes.join(leaf, "node").groupBy("root").agg(F.count(F.lit(1)).alias("cluster_devices"))
    people = labelled.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_people"))
    return (
        labelled.join(people, "root")
        .join(device_roots, "root", "left")
        .select(
            "luid",
            F.expr("substring(root, 2)").alias("cluster_id"),
            "cluster_people",
            F.coalesce("cluster_devices", F.lit(0)).cast("bigint").alias("cluster_devices"),
        )
    )


def snapshot_changes(graph: DataFrame, levels: list[str] = SNAPSHOT_LEVELS) -> DataFrame:
    """Persons added and removed, and devices that moved between persons, from the previous snapshot to the newest.

    A device moved if some person lost it and another gained it. Without a previous snapshot all persons are added.
    """
    order = [F.col(c).desc() for c in levels]
    keys = [tuple(k) for k in graph.select(*levels).dropna().distinct().orderBy(*order).limit(2).collect()]
    # plain comparisons, so that the scan can skip older snapshots
    is_one = lambda key: reduce(and_, [F.col(c) == F.lit(v) for c, v in zip(levels, key)])
    in_new = is_one(keys[0]) if keys else F.lit(False)
    in_old = is_one(keys[1]) if len(keys) > 1 else F.lit(False)
    rows = graph.filter((in_new | in_old) & F.col("luid").isNotNull()).select("luid", "duids", in_new.alias("is_new"))
    held = [F.bool_or("is_new").alias("after"), F.bool_or(~F.col("is_new")).alias("before")]
    none = F.lit(None).cast("array<string>")
    people = rows.groupBy("luid").agg(*held).filter("after != before").select(
        F.when(F.col("after"), "person_added").otherwise("person_removed").alias("change"), F.col("luid").alias("id"),
        none.alias("lost_by"), none.alias("gained_by"))
    links = rows.select("luid", "is_new", F.explode("duids").alias("d")).select(
        "luid", "is_new", strip_space(F.col("d.id")).alias("duid")).filter("duid != ''")
    changed = links.groupBy("duid", "luid").agg(*held).filter("after != before")
    persons = lambda side: F.sort_array(F.collect_list(F.when(F.col(side), F.col("luid"))))
    moved = changed.groupBy("duid").agg(persons("before").alias("lost_by"), persons("after").alias("gained_by")).filter(
        (F.size("lost_by") > 0) & (F.size("gained_by") > 0))
    return people.unionByName(moved.select(F.lit("device_moved").alias("change"), F.col("duid").alias("id"), "lost_by", "gained_by"))


def newest_snapshots(graph: DataFrame, n: int = 2, levels: list[str] = SNAPSHOT_LEVELS) -> list[DataFrame]:
    """The n newest snapshots as (luid, duids), newest first; the missing ones of a shorter history are empty."""
    keys = graph.select(*levels).dropna().distinct().orderBy(*[F.col(c).desc() for c in levels]).limit(n).collect()
    found = [graph.filter(reduce(and_, [F.col(c) == F.lit(k[c]) for c in levels])).select("luid", "duids") for k in keys]
    return found + [graph.select("luid", "duids").limit(0)] * (n - len(found))


def device_keys(snapshot: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Per device of a snapshot: its person's partner key, if any, as `<side>_key`, and `<side>_known`."""
    persons = device_person(graph_edges(snapshot).distinct())
    best = F.min(F.struct(md5_pick_key(PICK_SEED, "luid", "partner_id").alias("k"), F.col("partner_id").alias("p")))
    picks = pairs.groupBy("luid").agg(best.alias("b")).select("luid", F.col("b.p").alias(f"{side}_key"))
    return persons.join(picks, "luid", "left").select("duid", f"{side}_key", F.lit(True).alias(f"{side}_known"))


def partner_key_corrections(delivered: DataFrame, before: DataFrame, after: DataFrame, pairs: DataFrame) -> DataFrame:
    """Delivered events whose partner key differs between two graph snapshots: both keys and the kind of change.

    What either snapshot says of a device is put into one row first, so that events are joined once for each
    of their devices, not once for each snapshot as well. A new person with the same key changes nothing.
    """
    devices = device_keys(before, pairs, "old").join(device_keys(after, pairs, "new"), "duid", "full")
    told = ["old_key", "old_known", "new_key", "new_known"]
    events = delivered.select("auction_id", *DEVICE_COLUMNS).distinct()
    for side, column in zip(("req", "as"), DEVICE_COLUMNS):
        own = devices.select(F.col("duid").alias("_duid"), *[F.col(c).alias(f"{side}_{c}") for c in told])
        events = events.withColumn("_key", spread_missing_keys(F.col(column), F.col("auction_id")))
        events = events.join(own, events["_key"] == own["_duid"], "left").drop("_key", "_duid")
    # the request device decides if it has a person, even one without a key
    key = lambda when: F.when(F.col(f"req_{when}_known"), F.col(f"req_{when}_key")).otherwise(F.col(f"as_{when}_key"))
    keys = events.select("auction_id", key("old").alias("old_partner_id"), key("new").alias("new_partner_id"))
    kind = F.when(F.col("old_partner_id").isNull(), "added").when(F.col("new_partner_id").isNull(), "removed").otherwise("replaced")
    return keys.filter(~F.col("old_partner_id").eqNullSafe(F.col("new_partner_id"))).withColumn("correction", kind)
