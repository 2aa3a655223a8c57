"""Identity stitching jobs: persons for log rows, partner keys, the partner event file and graph measures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.functions.exprs import micros_to_units
from adsentry.functions.zones import account_zones, to_local, with_zone
from adsentry.operators import enrich, export
from adsentry.operators import erasure as ers
from adsentry.operators import identity as idn
from adsentry.session import run_dir
from adsentry.sources.sinks import write_single_psv_gzip, write_table
from adsentry.sources.tables import Tables, table_path

STITCH_COLUMNS = ["auction_id", "advertiser_id", "campaign_id", "request_duid_sha256", "most_associated_duid_sha256"]


def _snapshot(t: Tables) -> DataFrame:
    return idn.latest_snapshot(t.identity_graph)


def _persons(t: Tables) -> DataFrame:
    return idn.device_person(idn.identity_edges(_snapshot(t), t.auction_log))


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest person-device graph snapshot."""
    return _snapshot(Tables(spark, data_dir))


def crosswalk_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, distinct person-to-partner-key pairs."""
    return idn.crosswalk_pairs(Tables(spark, data_dir).partner_crosswalk)


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-person edges of the newest snapshot for devices seen in the log."""
    t = Tables(spark, data_dir)
    return idn.identity_edges(_snapshot(t), t.auction_log)


def stitched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its person, from the request device or else the most-associated device."""
    t = Tables(spark, data_dir)
    return idn.stitch(t.auction_log.select(*STITCH_COLUMNS), _persons(t))


def partner_key_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reproducible partner key per matched person."""
    t = Tables(spark, data_dir)
    stitched = idn.stitch(t.auction_log.select(*STITCH_COLUMNS), _persons(t))
    return idn.partner_key_pick(stitched, idn.crosswalk_pairs(t.partner_crosswalk))


def identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a device seen in the log belongs to several persons."""
    t = Tables(spark, data_dir)
    return idn.identity_collisions(idn.identity_edges(_snapshot(t), t.auction_log))


def identity_match_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of log rows resolved to a person, per account and campaign."""
    return idn.match_rate_by_campaign(stitched_log(spark, data_dir))


def person_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons and user ids reached per line item."""
    t = Tables(spark, data_dir)
    won = t.auction_log.filter(F.col("has_won") == 1).select(*STITCH_COLUMNS, "line_item_id", "uniq_imp_id")
    return idn.person_reach_frequency(idn.stitch(won, _persons(t)))


def person_frequency_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-device frequency per line item: persons reached and persons with at least k impressions.

    Impressions are counted per matched person instead of per user id, so a
    person seen on several devices is one member of the reach; rows without a
    person are left out.
    """
    from adsentry.operators import reach as rf

    t = Tables(spark, data_dir)
    won = rf.won_rows(t.auction_log.select(*STITCH_COLUMNS, "line_item_id", "has_won"))
    stitched = idn.stitch(won, _persons(t)).filter(F.col("matched_luid").isNotNull())
    per_person = stitched.groupBy(F.col("line_item_id").alias("cg_id"), F.col("matched_luid").alias("luid")).agg(
        F.sum("has_won").cast("bigint").alias("imps"))
    out = rf.frequency_cumulative(per_person)
    return out.withColumnRenamed("reach", "people").withColumnRenamed("avg_imp_per_user", "avg_imp_per_person")


def person_reach_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed reach and frequency report counted in persons: weekly and flight-total windows of local
    days per line item, persons reached and persons with at least k impressions (k = 1 to 50).

    Log rows are stitched to persons first; rows without a person are left out, so one person seen on
    several devices counts once in each window.
    """
    from adsentry.functions.zones import account_zones, local_date, with_zone
    from adsentry.operators import reach as rf
    from adsentry.plans.reach import REPORT_WINDOWS

    t = Tables(spark, data_dir)
    won = rf.won_rows(t.auction_log.select(*STITCH_COLUMNS, "line_item_id", "has_won", "request_time"))
    stitched = idn.stitch(won, _persons(t)).filter(F.col("matched_luid").isNotNull())
    local = with_zone(stitched, account_zones(t.accounts, t.ad_lookups)).withColumn("local_date", local_date())
    per_person = rf.windowed_user_frequency(local.withColumn("uniq_imp_id", F.col("matched_luid")), REPORT_WINDOWS)
    dist = rf.with_cg_name(rf.frequency_cumulative(per_person, ["window", "cg_id"]),
                           rf.line_item_names(t.ad_campaigns))
    buckets = [rf.bucket_name(k) for k in rf.THRESHOLDS]
    return dist.select("cg_id", "cg_name", "window", F.col("reach").alias("people"),
                       F.col("avg_imp_per_user").alias("avg_imp_per_person"), "impressions", *buckets)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons grouped into clusters that share devices, directly or through chains."""
    return idn.identity_clusters(_snapshot(Tables(spark, data_dir)))


FILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _keyed_rows(t: Tables) -> DataFrame:
    """Active log rows (won, clicked or converted) with person and partner key.

    The device-to-person table is stored once; it serves both device columns and tells whose keys to pick.
    """
    log = export.activity_filter(t.auction_log)
    persons = write_table(idn.device_person(idn.identity_edges(_snapshot(t), log)), run_dir(t.spark, "device_persons"))
    picks = idn.partner_key_pick(
        persons.select(F.col("luid").alias("matched_luid")), idn.crosswalk_pairs(t.partner_crosswalk)
    ).select(F.col("luid").alias("_pk_luid"), "partner_id")
    person_key = idn.spread_missing_keys(F.col("matched_luid"), F.col("auction_id"))
    keyed = idn.stitch(log, persons).withColumn("_person_key", person_key)
    return keyed.join(picks, keyed["_person_key"] == picks["_pk_luid"], "left").drop("_pk_luid", "_person_key")


def _export_rows(t: Tables) -> DataFrame:
    """Keyed rows with the names and the zone that the partner's file needs."""
    named = enrich.with_hierarchy_names(_keyed_rows(t), t.accounts, t.ad_campaigns, t.ad_lookups)
    aud = enrich.audience_dimension(t.ad_lookups).select("_aud_code", "audience_name")
    named = named.join(aud, named["matched_cseg_and_rt"] == aud["_aud_code"], "left").drop("_aud_code")
    return with_zone(named, account_zones(t.accounts, t.ad_lookups))


def _partner_layout(rows: DataFrame) -> DataFrame:
    event_type = F.when(F.col("has_click") == 1, "click").when(F.col("has_won") == 1, "impression")
    return rows.select(
        "partner_id",
        F.col("line_item_id").alias("campaign_id"),
        F.col("line_item_name").alias("campaign_name"),
        F.col("campaign_id").alias("ad_group_id"),
        F.col("campaign_name").alias("ad_group_name"),
        "advertiser_id",
        F.col("sub_advertiser_name").alias("advertiser_name"),
        F.col("supply_inventory_type").alias("media_type"),
        F.col("matched_cseg_and_rt").alias("audience_id"),
        "audience_name",
        F.col("nativead_id").alias("creative_id"),
        "creative_name",
        "device_type",
        event_type.alias("event_type"),
        F.col("auction_id").alias("event_id"),
        micros_to_units("cost").alias("total_cost"),
        to_local("request_time").alias("timestamp"),
    )


def identity_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The partner's 17-column event file: one gzip pipe-separated file named by its last day; returns its rows."""
    folder = output or run_dir(spark, "identity_export")
    # one task has to read all rows for the file; with equal names next to each other they take the least room
    layout = _partner_layout(_export_rows(Tables(spark, data_dir))).sortWithinPartitions("campaign_id", "creative_id", "audience_id")
    rows = write_table(layout, run_dir(spark, "identity_export_rows"), compression="zstd")
    last_day = rows.agg(F.max(F.col("timestamp").cast("date"))).first()[0]
    name = f"{last_day:%Y%m%d}.psv.gz" if last_day else "empty.psv.gz"
    write_single_psv_gzip(rows, folder, name, timestamp_format=FILE_TIME_FORMAT)
    return rows


def identity_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the partner export with a person and with a partner key."""
    return idn.fill_rates(_keyed_rows(Tables(spark, data_dir)))


def identity_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed from the previous person-device graph snapshot to the newest."""
    return idn.snapshot_changes(Tables(spark, data_dir).identity_snapshots)


def identity_export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Already delivered events whose partner key changes with the newest graph snapshot, so that only these are sent again."""
    t = Tables(spark, data_dir)
    after, before = idn.newest_snapshots(t.identity_snapshots)
    return idn.partner_key_corrections(export.activity_filter(t.auction_log), before, after, idn.crosswalk_pairs(t.partner_crosswalk))


def withdrawn_people_erasure(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the four tables that hold people without those who left the identity graph, and returns a receipt for each.

    The tables land under `output` with the names of the given ones, so that jobs can read them from there. The
    receipts are only returned if nobody who withdrew is left in them.
    """
    base = output or run_dir(spark, "withdrawn_people_erasure")
    t = Tables(spark, data_dir)
    people = write_table(ers.withdrawn_people(t.identity_graph, t.identity_snapshots), f"{base}/withdrawn")
    work = run_dir(spark, "withdrawn_people_erasure_work")
    persons = write_table(_persons(t), f"{work}/persons")
    matched = write_table(ers.matched_devices(t.auction_log, persons, people), f"{work}/matched")
    keys = idn.partner_key_pick(matched.withColumnRenamed("luid", "matched_luid"), idn.crosswalk_pairs(t.partner_crosswalk))
    graph_rows = t.identity_graph.select("luid").unionByName(t.identity_snapshots.select("luid"))
    receipts = write_table(ers.erasure_receipts(people, matched, graph_rows, t.partner_crosswalk, keys), f"{base}/receipts")

    write_table(ers.cleared_log(t.auction_log, matched), table_path(base, "auction_log"))
    left = []
    for name in ("identity_graph", "identity_snapshots", "partner_crosswalk"):
        left.append(write_table(ers.without_people(getattr(t, name), people), table_path(base, name)).select("luid"))
    left.append(ers.matched_devices(Tables(spark, base).auction_log, persons, people).select("luid"))
    if not reduce(DataFrame.unionByName, left).join(people, "luid", "left_semi").isEmpty():
        raise RuntimeError(f"people who withdrew are still in the tables under {base}")
    return receipts
