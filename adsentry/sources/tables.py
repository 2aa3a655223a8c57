"""Declared schemas of the input tables and the scan that reads them.

Each table is one Parquet dataset `<data_dir>/<name>.parquet` (a file or a
folder of parts). Reading with a declared schema keeps types stable across
files and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUCTION_LOG = _schema(
    ("auction_id", S), ("request_time", TS), ("log_date", DT), ("shard", I),
    ("advertiser_id", L), ("sub_advertiser_id", L), ("line_item_id", L), ("campaign_id", L), ("nativead_id", L),
    ("uniq_imp_id", S), ("request_duid_sha256", S), ("most_associated_duid_sha256", S),
    ("matched_cseg_and_rt", S), ("dma", S), ("conv_tracker_id", S), ("deal_id", S), ("network_id", L),
    ("supply_inventory_type", S), ("device_type", S), ("cost", L),
    ("has_won", I), ("has_click", I), ("has_conv", I), ("has_ltconv", I),
    ("has_secondary_conversion", I), ("has_s_ltconv", I),
    ("line_item_has_secondary_conversion_deduped", I), ("advertiser_has_secondary_conversion_deduped", I),
    ("country", S), ("region", S), ("zipcode", S), ("ip_address", S), ("ip_address_sha256", S),
    ("device_dnt", I), ("device_geo_lat", D), ("device_geo_long", D), ("user_agent", S),
    ("device_ifa", S), ("win_price", L), ("bid_price", L), ("conv_order_id", S), ("stats_click_time", L),
)

REPORTING_STATS = _schema(
    ("user_id", L), ("cached_hour", TS), ("cost", L), ("imp", L), ("click", L), ("conv", L), ("ltc", L),
    ("skan_conv", L),
)

ACCOUNTS = _schema(
    ("account_id", L), ("account_name", S), ("segment", S), ("region", S), ("timezone", S), ("updated_at", TS),
)

AD_CAMPAIGNS = _schema(
    ("campaign_id", L), ("campaign_name", S), ("campaign_type", S), ("channel", S), ("primary_goal", S),
    ("primary_goal_amount", D), ("budget_amount", D), ("start_date", DT), ("end_date", DT), ("status", S),
    ("is_deleted", B), ("line_item_id", L), ("line_item_name", S), ("sub_advertiser_id", L),
    ("sub_advertiser_name", S), ("account_id", L),
)

AD_LOOKUPS = _schema(
    ("lookup_type", S), ("code", S), ("name", S), ("display_name", S), ("parent_id", L), ("segment_id", L),
)

IDENTITY_GRAPH = _schema(
    ("luid", S), ("duids", T.ArrayType(T.StructType([T.StructField("id", S, True)]), True)),
    ("snapshot_year", I), ("snapshot_month", I), ("snapshot_day", I), ("snapshot_hour", I),
)

PARTNER_CROSSWALK = _schema(("luid", S), ("partner_id", S), ("match_tier", S))

CRM_OPPORTUNITIES = _schema(
    ("opportunity_id", S), ("account_id", L), ("stage_name", S), ("created_at", TS), ("close_date", TS),
    ("amount", D), ("updated_at", TS),
)

CRM_TOUCHPOINTS = _schema(
    ("touchpoint_id", S), ("opportunity_id", S), ("account_id", L), ("campaign_id", S), ("campaign_type", S),
    ("channel", S), ("touch_date", TS),
)

REVENUE_SOURCE = _schema(("opportunity_id", S), ("amount_source", D), ("source_system", S))

MARKETING_EVENTS = _schema(
    ("event_id", S), ("anonymous_user_id", S), ("auction_id", S), ("campaign_id", S), ("line_item_id", S),
    ("creative_id", S), ("conversion_tracker_id", S), ("conversion_event_id", S), ("order_id", S),
    ("event_type", S), ("supply_inventory_type", S), ("device_type", S), ("country", S), ("region", S),
    ("city", S), ("conversion_count_type", S), ("event_at", TS), ("cost_micros", D), ("conversion_value", D),
    ("has_impression", B), ("has_click", B), ("has_conversion", B), ("is_test_event", B), ("loaded_at", TS),
)

DAILY_DELIVERY = _schema(
    ("activity_date", DT), ("campaign_id", S), ("line_item_id", S), ("supply_inventory_type", S),
    ("device_type", S), ("impressions", L), ("clicks", L), ("conversions", L), ("reach_count", L),
    ("media_cost", D),
)

FREQUENCY_CAPS = T.StructType([
    T.StructField("line_item_id", T.LongType()),
    T.StructField("max_impressions", T.IntegerType()),
    T.StructField("valid_from", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "auction_log": AUCTION_LOG,
    "reporting_stats": REPORTING_STATS,
    "accounts": ACCOUNTS,
    "ad_campaigns": AD_CAMPAIGNS,
    "ad_lookups": AD_LOOKUPS,
    "identity_graph": IDENTITY_GRAPH,
    "identity_snapshots": IDENTITY_GRAPH,
    "frequency_caps": FREQUENCY_CAPS,
    "partner_crosswalk": PARTNER_CROSSWALK,
    "crm_opportunities": CRM_OPPORTUNITIES,
    "crm_touchpoints": CRM_TOUCHPOINTS,
    "revenue_source": REVENUE_SOURCE,
    "marketing_events": MARKETING_EVENTS,
    "daily_delivery": DAILY_DELIVERY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def daily_log_scan(spark: SparkSession, data_dir: str, start_utc, end_utc) -> DataFrame:
    """Log rows whose UTC request_time lies in [start_utc, end_utc), whatever day they were loaded on.

    Both bounds are literals on the stored column, so they reach the Parquet scan, whose
    statistics skip other times; rows loaded late or early are kept.
    """
    from pyspark.sql import functions as F

    return read_table(spark, data_dir, "auction_log").filter(
        (F.col("request_time") >= F.lit(start_utc).cast("timestamp_ntz"))
        & (F.col("request_time") < F.lit(end_utc).cast("timestamp_ntz"))
    )



def union_shards(frames: dict[int, DataFrame], column: str = "shard") -> DataFrame:
    """UNION ALL of per-shard results, each tagged with its shard number as text."""
    from pyspark.sql import functions as F

    tagged = [df.withColumn(column, F.lit(str(shard))) for shard, df in sorted(frames.items())]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


class Tables:
    """Lazy access to the tables of one data folder: `Tables(spark, dir).auction_log`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
