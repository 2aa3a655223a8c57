"""Name enrichment of log rows from the entity hierarchy and the lookup tables.

Each dimension is first reduced to one row per join key (the greatest name),
so every left join keeps the log's row count. The dimensions are small, and
Spark broadcasts them when their measured size is under the broadcast
threshold; otherwise it falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_names(lookups: DataFrame, lookup_type: str, key: str, name: str) -> DataFrame:
    """(key, name): greatest name per code of one lookup type."""
    return (
        lookups.filter(F.col("lookup_type") == lookup_type)
        .groupBy(F.col("code").alias(key))
        .agg(F.max("name").alias(name))
    )


def _left(df: DataFrame, dim: DataFrame, on) -> DataFrame:
    return df.join(dim, on, "left")


def with_hierarchy_names(log: DataFrame, accounts: DataFrame, campaigns: DataFrame, lookups: DataFrame) -> DataFrame:
    """Adds advertiser, sub-advertiser, line-item, campaign and creative names (as stored; NULL without a match)."""
    adv = accounts.groupBy(F.col("account_id").alias("_adv")).agg(F.max("account_name").alias("advertiser_name"))
    sub = campaigns.groupBy(F.col("sub_advertiser_id").alias("_sub")).agg(
        F.max("sub_advertiser_name").alias("sub_advertiser_name")
    )
    li = campaigns.groupBy(F.col("line_item_id").alias("_li")).agg(F.max("line_item_name").alias("line_item_name"))
    camp = campaigns.groupBy(F.col("campaign_id").alias("_camp")).agg(F.max("campaign_name").alias("campaign_name"))
    creative = (
        lookups.filter(F.col("lookup_type") == "creative")
        .groupBy(F.col("code").alias("_cr_code"), F.col("parent_id").alias("_cr_parent"))
        .agg(F.max("name").alias("creative_name"))
    )
    out = log
    out = _left(out, adv, out["advertiser_id"] == adv["_adv"])
    out = _left(out, sub, out["sub_advertiser_id"] == sub["_sub"])
    out = _left(out, li, out["line_item_id"] == li["_li"])
    out = _left(out, camp, out["campaign_id"] == camp["_camp"])
    out = _left(
        out,
        creative,
        (out["nativead_id"].cast("string") == creative["_cr_code"]) & (out["campaign_id"] == creative["_cr_parent"]),
    )
    return out.drop("_adv", "_sub", "_li", "_camp", "_cr_code", "_cr_parent")


def audience_dimension(lookups: DataFrame) -> DataFrame:
    """(code, audience_name, custom_segment_id): custom segments win over retargeting segments."""
    custom = (
        lookups.filter(F.col("lookup_type") == "custom_segment")
        .groupBy(F.col("code").alias("_aud_code"))
        .agg(F.max(F.struct("segment_id", F.coalesce("display_name", "name").alias("label"))).alias("_best"))
        .select("_aud_code", F.col("_best.label").alias("_custom_name"),
                F.col("_best.segment_id").alias("custom_segment_id"), F.lit(True).alias("_is_custom"))
    )
    retarget = lookup_names(lookups, "rt_segment", "_aud_code", "_rt_name")
    both = custom.join(retarget, "_aud_code", "full")
    return both.select(
        "_aud_code",
        F.when(F.col("_is_custom"), F.col("_custom_name")).otherwise(F.col("_rt_name")).alias("audience_name"),
        "custom_segment_id",
    )


def with_lookup_names(log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Adds audience, market, conversion tracker, network and deal names; blanks deal ids that are not
    customer-supplied. All name columns are always present."""
    aud = audience_dimension(lookups)
    dma = lookup_names(lookups, "dma", "_dma_code", "dma_name")
    tracker = lookup_names(lookups, "tracker", "_tr_code", "conversion_name")
    network = lookup_names(lookups, "network", "_net_code", "network_name")
    deal = lookup_names(lookups, "deal", "_deal_code", "deal_name")
    byod = (
        lookups.filter(F.col("lookup_type") == "byod_deal")
        .select(F.col("code").alias("_byod_code"))
        .distinct()
        .withColumn("_is_byod", F.lit(True))
    )
    out = log
    out = _left(out, aud, out["matched_cseg_and_rt"] == aud["_aud_code"])
    out = _left(out, dma, out["dma"] == dma["_dma_code"])
    tracker_id = F.col("conv_tracker_id")
    out = _left(out, tracker, (tracker_id == tracker["_tr_code"]) & (F.trim(tracker_id) != ""))
    out = _left(out, network, out["network_id"].cast("string") == network["_net_code"])
    out = _left(out, deal, out["deal_id"] == deal["_deal_code"])
    out = _left(out, byod, out["deal_id"] == byod["_byod_code"])
    out = out.withColumn("deal_id", F.when(F.col("_is_byod"), F.col("deal_id")).otherwise(F.lit("")))
    return out.drop("_aud_code", "_dma_code", "_tr_code", "_net_code", "_deal_code", "_byod_code", "_is_byod")
