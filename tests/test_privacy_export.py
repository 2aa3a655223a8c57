import datetime as dt

from frames import frame
from pyspark.sql import functions as F

from adsentry.functions.zones import local_days_filter
from adsentry.operators import enrich, export, privacy

# Made-up addresses and hashes for the test.
BASE = {"auction_id": "a", "country": "us", "region": "ny", "network_id": 1, "device_dnt": 0,
        "zipcode": "12345-6789", "ip_address": "10.0.0.1", "ip_address_sha256": "h", "user_agent": "ua",
        "device_geo_lat": 1.0, "device_geo_long": 2.0, "device_ifa": "ifa", "win_price": 5, "bid_price": 6,
        "conv_order_id": "o", "has_conv": 0}


def _masked(spark, rows):
    return {r.auction_id: r for r in privacy.apply_privacy(frame(spark, "auction_log", rows)).collect()}


def test_policy_cases(spark):
    rows = [
        BASE,
        {**BASE, "auction_id": "ca", "country": "ca", "zipcode": "A1B 2C3"},
        {**BASE, "auction_id": "va", "region": "va"},
        {**BASE, "auction_id": "noregion", "region": None},
        {**BASE, "auction_id": "dnt", "device_dnt": 1},
        {**BASE, "auction_id": "dnt_conv", "device_dnt": 1, "has_conv": 1},
        {**BASE, "auction_id": "net", "network_id": 211},
        {**BASE, "auction_id": "blank", "country": ""},
        {**BASE, "auction_id": "nullc", "country": None},
        {**BASE, "auction_id": "outside", "country": "zz"},
    ]
    m = _masked(spark, rows)
    assert m["a"].zipcode == "12345" and m["ca"].zipcode == "A1B"
    assert (m["a"].device_geo_lat, m["a"].ip_address, m["a"].user_agent) == (1.0, "10.0.0.1", "ua")
    assert m["va"].device_geo_lat is None and m["va"].user_agent == "ua"
    assert m["noregion"].device_geo_long is None
    assert (m["dnt"].ip_address, m["dnt"].user_agent, m["dnt"].device_geo_lat) == (None, None, None)
    assert m["dnt_conv"].ip_address == "h"
    for k in ("net", "blank", "nullc", "outside"):
        assert m[k].ip_address is None and m[k].user_agent is None, k
    cols = privacy.apply_privacy(frame(spark, "auction_log", rows)).columns
    assert not {"device_ifa", "win_price", "bid_price", "conv_order_id"} & set(cols)


def test_local_day_bounds_follow_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 4, 59, 59), "America/New_York"), (dt.datetime(2024, 3, 10, 5, 0), "America/New_York"),
         (dt.datetime(2024, 3, 11, 3, 59, 59), "America/New_York"), (dt.datetime(2024, 3, 11, 4, 0), "America/New_York")],
        "request_time timestamp_ntz, zone_id string")
    kept = df.filter(local_days_filter(dt.date(2024, 3, 10), dt.date(2024, 3, 10))).collect()
    assert [r.request_time for r in kept] == [dt.datetime(2024, 3, 10, 5, 0), dt.datetime(2024, 3, 11, 3, 59, 59)]


def test_renames_apply_at_once(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = export.rename_columns(df, export.parse_renames("a:b,b:c,broken,:x,y:"))
    assert out.columns == ["b", "c"] and tuple(out.collect()[0]) == (1, 2)


def test_shaping_orders_dimensions_before_metrics(spark):
    df = spark.createDataFrame([(None, 5_000_000, "x", 3)], "has_won int, cost bigint, dim string, other int")
    out = export.shape_export(df, "cost, has_won, nope, dim", "cost:spend")
    assert out.columns == ["dim", "spend", "has_won"]
    assert tuple(out.collect()[0]) == ("x", 5.0, 0)


def test_time_columns_convert_only_above_the_share(spark):
    good = [f"2026-09-0{i} 10:00:00" for i in range(1, 9)]
    seven = good[:7] + ["bad", "bad", None]
    eight = good[:8] + ["bad", None]
    df = spark.createDataFrame(list(zip(seven, eight, range(10))), "a_time string, b_time string, n int")
    out = export.normalize_time_columns(df)
    rows = out.collect()
    assert [r.a_time for r in rows] == seven
    assert [r.b_time for r in rows][:8] == good and [r.b_time for r in rows][8:] == [None, None]
    assert dict(out.dtypes)["n"] == "int"


def test_time_like_names():
    assert export.is_time_like("Request_Date") and not export.is_time_like("time_zone")
    assert export.is_time_like("stats_imp_time") and not export.is_time_like("timezone")
    assert not export.is_time_like("update_count")


def test_deal_ids_are_blanked_unless_customer_supplied(spark):
    lookups = frame(spark, "ad_lookups", [
        {"lookup_type": "deal", "code": "d1", "name": "Deal One"},
        {"lookup_type": "deal", "code": "d2", "name": "Deal Two"},
        {"lookup_type": "byod_deal", "code": "d2"},
        {"lookup_type": "custom_segment", "code": "s1", "name": "n", "display_name": "Shown", "segment_id": 3},
        {"lookup_type": "custom_segment", "code": "s1", "name": "old", "segment_id": 1},
        {"lookup_type": "rt_segment", "code": "s1", "name": "rt"},
        {"lookup_type": "rt_segment", "code": "s2", "name": "rt2"},
        {"lookup_type": "tracker", "code": " ", "name": "blank tracker"},
    ])
    log = frame(spark, "auction_log", [
        {"auction_id": "1", "deal_id": "d1", "matched_cseg_and_rt": "s1", "conv_tracker_id": " "},
        {"auction_id": "2", "deal_id": "d2", "matched_cseg_and_rt": "s2"},
        {"auction_id": "3", "deal_id": None},
    ])
    got = {r.auction_id: r for r in enrich.with_lookup_names(log, lookups).collect()}
    assert (got["1"].deal_id, got["1"].deal_name) == ("", "Deal One")
    assert (got["2"].deal_id, got["2"].deal_name) == ("d2", "Deal Two")
    assert got["3"].deal_id == ""
    assert (got["1"].audience_name, got["1"].custom_segment_id) == ("Shown", 3)
    assert (got["2"].audience_name, got["2"].custom_segment_id) == ("rt2", None)
    assert got["1"].conversion_name is None


def test_creative_name_follows_its_campaign(spark):
    lookups = frame(spark, "ad_lookups", [
        {"lookup_type": "creative", "code": "7", "parent_id": 1, "name": "in one"},
        {"lookup_type": "creative", "code": "7", "parent_id": 2, "name": "in two"},
    ])
    campaigns = frame(spark, "ad_campaigns", [{"campaign_id": 1, "campaign_name": "one", "account_id": 1,
                                               "line_item_id": 1, "sub_advertiser_id": 1}])
    accounts = frame(spark, "accounts", [{"account_id": 9, "account_name": " A "}])
    log = frame(spark, "auction_log", [{"auction_id": "x", "advertiser_id": 9, "campaign_id": c, "nativead_id": 7}
                                       for c in (1, 2, 2)])
    out = enrich.with_hierarchy_names(log, accounts, campaigns, lookups)
    assert out.count() == 3
    names = sorted((r.campaign_id, r.creative_name, r.advertiser_name) for r in out.collect())
    assert names == [(1, "in one", " A "), (2, "in two", " A "), (2, "in two", " A ")]


def test_text_table_columns(spark):
    from adsentry.sources.sinks import as_text_columns

    df = spark.createDataFrame([(1, None, dt.datetime(2026, 1, 1, 1, 2, 3, 500000), dt.datetime(2026, 1, 1))],
                               "a bigint, b string, t timestamp_ntz, u timestamp_ntz")
    assert tuple(as_text_columns(df).collect()[0]) == ("1", "", "2026-01-01 01:02:03.5", "2026-01-01 00:00:00")


def test_entity_and_activity_filters(spark):
    log = frame(spark, "auction_log", [
        {"auction_id": "a", "advertiser_id": 1, "campaign_id": 10, "has_won": 1, "has_click": 0, "has_conv": 0},
        {"auction_id": "b", "advertiser_id": 1, "campaign_id": 11, "has_won": 0, "has_click": 0, "has_conv": 0},
        {"auction_id": "c", "advertiser_id": 2, "campaign_id": 10, "has_won": 0, "has_click": 0, "has_conv": 1},
    ])
    def pick(df):
        return sorted(r.auction_id for r in df.collect())

    assert pick(export.entity_filter(log, "campaign", [10], 1)) == ["a", "c"]
    assert pick(export.entity_filter(log, "account", [10], 1)) == ["a", "b"]
    assert pick(export.activity_filter(log)) == ["a", "c"]
    assert pick(export.sample_rows(log, 2)) == ["a", "b"]


def test_daily_log_scan_and_shard_union(spark, sf01):
    from pyspark.sql import functions as F

    from adsentry.sources.tables import daily_log_scan, read_table, union_shards

    start, end = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 3)
    got = daily_log_scan(spark, sf01, start, end)
    full = read_table(spark, sf01, "auction_log").filter(
        (F.col("request_time") >= F.lit(start)) & (F.col("request_time") < F.lit(end)))
    assert got.count() == full.count() > 0
    parts = {s: got.filter(F.col("shard") == s).drop("shard") for s in range(4)}
    merged = union_shards(parts)
    assert merged.count() == got.count()
    assert sorted(r.shard for r in merged.select("shard").distinct().collect()) == ["0", "1", "2", "3"]
