"""Erasure of people who have left the identity graph from everything kept about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.operators.identity import DEVICE_COLUMNS, latest_snapshot, newest_snapshot_key, spread_missing_keys, stitch

#: Log columns that tell who a row is about; the rest stays for billing.
PERSONAL_COLUMNS = ["uniq_imp_id", *DEVICE_COLUMNS, "ip_address", "ip_address_sha256", "user_agent", "device_ifa",
                    "device_geo_lat", "device_geo_long"]


def withdrawn_people(graph: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(luid) of everyone in either table whom the newest of `snapshots` lacks; nobody if there is no snapshot."""
    known = graph.select("luid").unionByName(snapshots.select("luid")).filter(F.col("luid").isNotNull()).distinct()
    if newest_snapshot_key(snapshots) is None:
        return known.limit(0)
    return known.join(latest_snapshot(snapshots).select("luid"), "luid", "left_anti")


def without_people(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Rows of other people, and those without a luid."""
    return rows.join(people, "luid", "left_anti").select(*rows.columns)


def matched_devices(log: DataFrame, persons: DataFrame, people: DataFrame) -> DataFrame:
    """Both device columns, luid and log_rows of each pair of devices whose log rows are stitched to one of `people`.

    The devices alone decide who a row is about, so each pair of them is stitched once, whatever its number of rows.
    """
    pairs = log.groupBy(*DEVICE_COLUMNS).agg(F.count(F.lit(1)).alias("log_rows")).withColumn("_salt", F.xxhash64(*DEVICE_COLUMNS))
    stitched = stitch(pairs, persons, "_salt").withColumn("luid", spread_missing_keys(F.col("matched_luid"), F.col("_salt")))
    return stitched.join(people, "luid", "left_semi").select(*DEVICE_COLUMNS, "luid", "log_rows")


def cleared_log(log: DataFrame, matched: DataFrame) -> DataFrame:
    """All log rows; those with a pair of devices in `matched` lose their personal columns."""
    request, associated = DEVICE_COLUMNS
    # rows without any device are about nobody; they get keys of their own, so that they need not meet in one task
    spread = F.when(F.col(request).isNull() & F.col(associated).isNull(), F.xxhash64("auction_id")).otherwise(F.lit(0).cast("long"))
    marks = matched.select(F.col(request).alias("_request"), F.col(associated).alias("_associated"),
                           F.lit(0).cast("long").alias("_same"), F.lit(True).alias("_is_matched"))
    marked = log.withColumn("_spread", spread).join(
        marks, (F.col("_spread") == F.col("_same")) & F.col(request).eqNullSafe(F.col("_request"))
        & F.col(associated).eqNullSafe(F.col("_associated")), "left")
    return marked.select(*[F.when(F.col("_is_matched").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else c for c in log.columns])


def erasure_receipts(people: DataFrame, matched: DataFrame, graph_rows: DataFrame, crosswalk: DataFrame, keys: DataFrame) -> DataFrame:
    """Per person: rows cleared in the log and removed from the graph tables and the crosswalk, and the partner's key.

    `matched` comes from `matched_devices`; `graph_rows` has one luid for each row, `keys` the key picked for each person.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(people, "luid", "left_semi").groupBy("luid").agg(F.count(F.lit(1)).alias(name))

    log_rows = matched.groupBy("luid").agg(F.sum("log_rows").alias("log_rows"))
    found = people.join(log_rows, "luid", "left").join(counted(graph_rows, "graph_rows"), "luid", "left").join(
        counted(crosswalk.select("luid"), "crosswalk_rows"), "luid", "left").join(keys.select("luid", "partner_id"), "luid", "left")
    return found.fillna(0, ["log_rows", "graph_rows", "crosswalk_rows"]).select(
        "luid", "log_rows", "graph_rows", "crosswalk_rows", "partner_id")
