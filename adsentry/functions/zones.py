"""Account time zones and local calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.functions.exprs import local_day, local_hour


def account_zones(accounts: DataFrame, lookups: DataFrame, default: str = "UTC") -> DataFrame:
    """(account_id, zone_id): the zone id of each account.

    The account's label is its greatest `timezone`; the label resolves through
    `zone` lookups by exact code, taking the greatest zone id. Missing either
    gives `default`. The result has one row per account, a dimension-sized
    table that Spark broadcasts when its measured size allows.
    """
    labels = accounts.groupBy("account_id").agg(F.max("timezone").alias("zone_label"))
    zones = (
        lookups.filter(F.col("lookup_type") == "zone")
        .groupBy(F.col("code").alias("zone_label"))
        .agg(F.max("name").alias("zone_name"))
    )
    return labels.join(zones, "zone_label", "left").select(
        "account_id", F.coalesce("zone_name", F.lit(default)).alias("zone_id")
    )


def with_zone(log: DataFrame, zones: DataFrame, account_col: str = "advertiser_id", default: str = "UTC") -> DataFrame:
    """Adds `zone_id` to each log row by its account; unknown accounts get `default`."""
    z = zones.withColumnRenamed("account_id", "_zone_account")
    return (
        log.join(z, log[account_col] == z["_zone_account"], "left")
        .withColumn("zone_id", F.coalesce(F.col("zone_id"), F.lit(default)))
        .drop("_zone_account")
    )


def to_local(ts: str | Column, zone: str | Column = "zone_id") -> Column:
    zone = F.col(zone) if isinstance(zone, str) else zone
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def local_date(ts: str | Column = "request_time", zone: str | Column = "zone_id") -> Column:
    return to_local(ts, zone).cast("date")


def utc_bound(day: dt.date, zone: str | Column = "zone_id") -> Column:
    """UTC instant of local midnight starting `day` in `zone` (daylight saving respected)."""
    zone = F.col(zone) if isinstance(zone, str) else zone
    start = dt.datetime(day.year, day.month, day.day)
    return F.convert_timezone(zone, F.lit("UTC"), F.lit(start).cast("timestamp_ntz"))


def local_days_filter(first_day: dt.date, last_day: dt.date, ts: str = "request_time", zone: str = "zone_id") -> Column:
    """Rows whose UTC `ts` falls in whole local days first_day..last_day of the row's zone."""
    after = last_day + dt.timedelta(days=1)
    return (F.col(ts) >= utc_bound(first_day, zone)) & (F.col(ts) < utc_bound(after, zone))


def coarse_utc_filter(first_day: dt.date, last_day: dt.date, ts: str = "request_time") -> Column:
    """A zone-independent superset of `local_days_filter` on literals, so the Parquet scan can skip data.

    Local offsets lie within -12h..+14h, so a day of margin on each side is enough.
    """
    lo = dt.datetime(first_day.year, first_day.month, first_day.day) - dt.timedelta(days=1)
    hi = dt.datetime(last_day.year, last_day.month, last_day.day) + dt.timedelta(days=2)
    return (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz"))


def local_time_columns(df: DataFrame, ts: str = "request_time", zone: str = "zone_id") -> DataFrame:
    """Replaces `ts` with local time and adds `request_date` / `request_hour` truncations of it."""
    loc = to_local(ts, zone)
    return df.withColumn(ts, loc).withColumns({"request_date": local_day(ts), "request_hour": local_hour(ts)})
