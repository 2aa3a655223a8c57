"""Reach and frequency jobs per line item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.functions.zones import account_zones, local_date, with_zone
from adsentry.operators import reach as rf
from adsentry.session import run_dir
from adsentry.sources.sinks import write_csv, write_table
from adsentry.sources.tables import Tables

# The flight's reporting windows of local days, first and last day inclusive:
# six weekly windows and two running totals.
REPORT_WINDOWS: list[tuple[str, dt.date, dt.date]] = [
    ("Weekly (8/24-8/30)", dt.date(2026, 8, 24), dt.date(2026, 8, 30)),
    ("Weekly (8/31-9/6)", dt.date(2026, 8, 31), dt.date(2026, 9, 6)),
    ("Weekly (9/7-9/13)", dt.date(2026, 9, 7), dt.date(2026, 9, 13)),
    ("Weekly (9/14-9/20)", dt.date(2026, 9, 14), dt.date(2026, 9, 20)),
    ("Weekly (9/21-9/27)", dt.date(2026, 9, 21), dt.date(2026, 9, 27)),
    ("Weekly (9/28-10/1)", dt.date(2026, 9, 28), dt.date(2026, 10, 1)),
    ("Total (8/24-9/13)", dt.date(2026, 8, 24), dt.date(2026, 9, 13)),
    ("Total (8/24-10/1)", dt.date(2026, 8, 24), dt.date(2026, 10, 1)),
]

LOG_COLUMNS = ["advertiser_id", "line_item_id", "uniq_imp_id", "has_won", "request_time"]


def _won(t: Tables) -> DataFrame:
    return rf.won_rows(t.auction_log.select(*LOG_COLUMNS))


def _won_local(t: Tables) -> DataFrame:
    zones = account_zones(t.accounts, t.ad_lookups)
    return with_zone(_won(t), zones).withColumn("local_date", local_date())


def _names(t: Tables) -> DataFrame:
    return rf.line_item_names(t.ad_campaigns)


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach, impressions and frequency per line item over the whole log."""
    t = Tables(spark, data_dir)
    out = rf.with_cg_name(rf.reach_frequency(_won(t)), _names(t))
    return out.select("cg_id", "cg_name", "reach", "impressions", "frequency")


def user_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per line item and user."""
    return rf.user_frequency(_won(Tables(spark, data_dir)))


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per exact impression count per line item."""
    return rf.frequency_histogram(user_frequency(spark, data_dir))


def _cumulative(t: Tables, user_freq: DataFrame) -> DataFrame:
    out = rf.with_cg_name(rf.frequency_cumulative(user_freq), _names(t))
    return out.select("cg_id", "cg_name", *[c for c in out.columns if c not in ("cg_id", "cg_name")])


def frequency_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative (k+) frequency distribution per line item over the whole log."""
    t = Tables(spark, data_dir)
    return _cumulative(t, rf.user_frequency(_won(t)))


def frequency_exact(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Exact-count (Nx) frequency distribution per line item.

    The per-user counts are stored once: one small action reads the observed
    counts (the pivot columns) and the pivot reads the same stored table.
    """
    t = Tables(spark, data_dir)
    uf = write_table(rf.user_frequency(_won(t)), output or f"{run_dir(spark, 'frequency_exact')}/user_frequency")
    out = rf.with_cg_name(rf.frequency_exact(uf, rf.observed_counts(uf)), _names(t))
    return out.select("cg_id", "cg_name", *[c for c in out.columns if c not in ("cg_id", "cg_name")])


def frequency_trailing(spark: SparkSession, data_dir: str, days: int = 7, output: str | None = None) -> DataFrame:
    """Cumulative distribution over the trailing `days` local days before the latest delivery day.

    The log is read once, into per-(line item, user, local day) totals; the
    latest day and the trailing distribution both come from those totals.
    """
    t = Tables(spark, data_dir)
    daily = _won_local(t).groupBy(F.col("line_item_id").alias("cg_id"), "uniq_imp_id", "local_date").agg(
        F.sum("has_won").alias("has_won"))
    daily = write_table(daily, output or f"{run_dir(spark, 'frequency_trailing')}/daily_user_totals")
    trailing = rf.trailing_window(daily, days)
    return _cumulative(t, rf.user_frequency(trailing))


def _reach_report(t: Tables, windows=REPORT_WINDOWS) -> DataFrame:
    log = t.auction_log
    rf.require_columns(log, rf.REQUIRED_LOG_COLUMNS + ["advertiser_id"])
    uf = rf.windowed_user_frequency(_won_local(t), windows)
    dist = rf.frequency_cumulative(uf, ["window", "cg_id"])
    out = rf.with_cg_name(dist, _names(t))
    buckets = [rf.bucket_name(k) for k in rf.THRESHOLDS]
    return out.select("cg_id", "cg_name", "window", "reach", "avg_imp_per_user", "impressions", *buckets)


def reach_frequency_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The windowed reach and frequency report, stored as a table and delivered as CSV with a byte-order mark."""
    base = output or run_dir(spark, "reach_frequency_report")
    report = write_table(_reach_report(Tables(spark, data_dir)), f"{base}/table")
    write_csv(report, f"{base}/csv", bom=True, single_file=True,
              order_by=[rf.window_order(REPORT_WINDOWS), F.desc("avg_imp_per_user"), "cg_id"])
    return report


def frequency_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First rows of the report: windows in order, heaviest average frequency first."""
    report = _reach_report(Tables(spark, data_dir))
    top = report.orderBy(rf.window_order(REPORT_WINDOWS), F.desc("avg_imp_per_user"), "cg_id").limit(n)
    return top.select("cg_id", "cg_name", "window", "reach", "avg_imp_per_user", "impressions",
                      "freq_1_plus", "freq_5_plus", "freq_10_plus", "freq_20_plus")


def delivery_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and first / last local delivery day per line item."""
    return rf.delivery_span(_won_local(Tables(spark, data_dir)))


def daily_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach accumulated through each local delivery day per line item."""
    return rf.daily_cumulative_reach(_won_local(Tables(spark, data_dir)))


def approx_reach_by_line_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per line item (HyperLogLog++, about 1% standard error)."""
    return rf.approx_reach(_won(Tables(spark, data_dir)))


def approx_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50 / p90 / p99 of impressions per user per line item."""
    return rf.approx_frequency_quantiles(rf.user_frequency(_won(Tables(spark, data_dir))))


def approx_daily_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated cumulative reach per line item and local day from running sketch unions."""
    return rf.approx_daily_cumulative_reach(_won_local(Tables(spark, data_dir)))


def frequency_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of frequency caps per line item and local day."""
    t = Tables(spark, data_dir)
    won = rf.won_rows(t.auction_log.select("auction_id", *LOG_COLUMNS))
    local = with_zone(won, account_zones(t.accounts, t.ad_lookups)).withColumn("local_date", local_date())
    return rf.frequency_cap_breaches(local, t.frequency_caps)


def exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and conversion rates of a user's first, second and later exposures to each line item."""
    return rf.exposure_response(Tables(spark, data_dir).auction_log)


def line_item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that each pair of an account's line items both reached."""
    return rf.line_item_overlap(Tables(spark, data_dir).auction_log)
