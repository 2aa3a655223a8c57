"""Reconciliation of the auction log against the reporting system's own totals.

Both sides are aggregated to account-day grain before the join (the stats are
per account and hour, the log per event), so the join is between two tables
the size of accounts × days, whatever the log volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions.exprs import MICROS

VARIANCE_LIMIT_PCT = 0.5
# (measure, log column, stats column)
MEASURES = [
    ("cost", "cost", "cost"),
    ("imps", "has_won", "imp"),
    ("clicks", "has_click", "click"),
    ("conv", "has_conv", "conv"),
    ("ltconv", "has_ltconv", "ltc"),
]


def log_totals(log: DataFrame) -> DataFrame:
    """Per log_date, shard and account: money in units (summed as integers first), event counts."""
    return log.groupBy("log_date", "shard", "advertiser_id").agg(
        (F.sum("cost") / F.lit(float(MICROS))).alias("log_cost"),
        *[F.sum(src).cast("bigint").alias(f"log_{m}") for m, src, _ in MEASURES[1:]],
    )


def stats_totals(stats: DataFrame) -> DataFrame:
    """Per account and UTC day; device-network conversions (skans) removed from conversions, floored at 0."""
    agg = stats.groupBy(F.col("user_id"), F.col("cached_hour").cast("date").alias("stats_date")).agg(
        (F.sum("cost") / F.lit(float(MICROS))).alias("stats_cost"),
        *[F.sum(src).cast("bigint").alias(f"stats_{m}") for m, _, src in MEASURES[1:]],
        F.coalesce(F.sum("skan_conv"), F.lit(0)).alias("skans"),
    )
    adjust = {
        c: F.when(F.col("skans") > 0, F.greatest(F.lit(0), F.col(c) - F.col("skans"))).otherwise(F.col(c))
        for c in ("stats_conv", "stats_ltconv")
    }
    return agg.withColumns(adjust).drop("skans")


def _pct(diff: Column, log_value: Column) -> Column:
    return F.when(log_value != 0, F.bround(diff / log_value * F.lit(100.0), 4))


AUDIT_COLUMNS = [
    "log_date", "shard", "advertiser_id", "log_cost", "log_imps", "log_clicks", "log_conv", "log_ltconv",
    "stats_cost", "stats_imps", "stats_clicks", "stats_conv", "stats_ltconv", "stats_missing",
    "cost_diff", "cost_pct", "imps_diff", "imps_pct", "clicks_diff", "clicks_pct", "conv_diff", "conv_pct",
    "ltconv_diff", "ltconv_pct", "flagged",
]


def reconciliation_audit(log: DataFrame, stats: DataFrame, limit_pct: float = VARIANCE_LIMIT_PCT) -> DataFrame:
    """Log totals per account and shard against the account's whole-day stats, with rounded variances and flags."""
    lt = log_totals(log)
    st = stats_totals(stats)
    joined = lt.join(st, (lt["advertiser_id"] == st["user_id"]) & (lt["log_date"] == st["stats_date"]), "left")
    joined = joined.withColumn("stats_missing", F.col("user_id").isNull()).drop("user_id", "stats_date")
    variances: dict[str, Column] = {}
    flag = F.lit(False)
    for m, _, _ in MEASURES:
        log_v, stats_v = F.col(f"log_{m}"), F.col(f"stats_{m}")
        diff = F.bround(stats_v.cast("double") - log_v.cast("double"), 4)
        variances[f"{m}_diff"] = diff
        variances[f"{m}_pct"] = _pct(diff, log_v.cast("double"))
    out = joined.withColumns(variances)
    for m, _, _ in MEASURES:
        pct, diff, log_v = F.col(f"{m}_pct"), F.col(f"{m}_diff"), F.col(f"log_{m}")
        flag = flag | F.coalesce(F.abs(pct) > limit_pct, F.lit(False)) | F.coalesce((log_v == 0) & (diff != 0),
                                                                                   F.lit(False))
    return out.withColumn("flagged", ~F.col("stats_missing") & flag).select(*AUDIT_COLUMNS)


def discrepancy_summary(audit: DataFrame) -> DataFrame:
    """Per log_date: rows audited, flagged and without stats, and the largest absolute variances."""
    return audit.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("audited_rows"),
        F.count_if(F.col("flagged")).alias("flagged_rows"),
        (F.count_if(F.col("flagged")) > 0).alias("any_flagged"),
        F.count_if(F.col("stats_missing")).alias("stats_missing_rows"),
        *[F.max(F.abs(f"{m}_pct")).alias(f"max_abs_{m}_pct") for m, _, _ in MEASURES],
        *[F.max(F.abs(f"{m}_diff")).alias(f"max_abs_{m}_diff") for m, _, _ in MEASURES],
    )


def late_row_profile(log: DataFrame) -> DataFrame:
    """Rows per load day and UTC request day, with the lag between them."""
    request_date = F.col("request_time").cast("date")
    agg = log.groupBy("log_date", request_date.alias("request_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("has_won").cast("bigint").alias("impressions"),
        (F.sum("cost") / F.lit(float(MICROS))).alias("cost"),
    )
    return agg.select("log_date", "request_date", F.datediff("log_date", "request_date").cast("int").alias("lag_days"),
                      "row_count", "impressions", "cost")


def account_trend(audit: DataFrame) -> DataFrame:
    """Per account over the audited days: days audited, days flagged, days without stats and the largest
    absolute variances, to find accounts whose reporting drifts repeatedly."""
    day = F.col("log_date")
    return audit.groupBy("advertiser_id").agg(
        F.count_distinct(day).alias("days_audited"),
        F.count_distinct(F.when(F.col("flagged"), day)).alias("days_flagged"),
        F.count_distinct(F.when(F.col("stats_missing"), day)).alias("days_without_stats"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        *[F.max(F.abs(f"{m}_pct")).alias(f"max_abs_{m}_pct") for m, _, _ in MEASURES],
    )


def daily_totals(log: DataFrame, day: Column) -> DataFrame:
    """Impressions and cost (in micro-units) per day and account."""
    return log.groupBy(day.alias("day"), "advertiser_id").agg(
        F.sum("has_won").cast("bigint").alias("imps"), F.sum("cost").cast("bigint").alias("cost_micros"))


def one_copy_per_auction(log: DataFrame) -> DataFrame:
    """What restated totals need, once per auction: replayed rows are copies, whichever day they were loaded on."""
    return log.select("auction_id", F.col("request_time").cast("date").alias("request_day"), "advertiser_id", "has_won",
                      "cost").distinct()


def restatement(loaded: DataFrame, restated: DataFrame, stats: DataFrame) -> DataFrame:
    """Restated totals per day and account next to those first loaded and those of the reporting system.

    Nothing loaded counts as 0, missing stats stay NULL. Money is subtracted in micro-units.
    """
    keys = ["day", "advertiser_id"]
    reported = stats.groupBy(F.col("cached_hour").cast("date").alias("day"), F.col("user_id").alias("advertiser_id")).agg(
        F.sum("imp").cast("bigint").alias("stats_imps"), F.sum("cost").cast("bigint").alias("stats_micros"))
    before = loaded.select(*keys, F.col("imps").alias("loaded_imps"), F.col("cost_micros").alias("loaded_micros"))
    joined = restated.join(before, keys, "left").join(reported, keys, "left")
    units = lambda c: c / F.lit(float(MICROS))
    return joined.select(
        *keys, F.coalesce("loaded_imps", F.lit(0)).alias("loaded_imps"),
        units(F.coalesce("loaded_micros", F.lit(0))).alias("loaded_cost"),
        F.col("imps").alias("restated_imps"), units(F.col("cost_micros")).alias("restated_cost"),
        "stats_imps", units(F.col("stats_micros")).alias("stats_cost"),
        (F.col("stats_imps") - F.col("imps")).alias("imps_gap"),
        units(F.col("stats_micros") - F.col("cost_micros")).alias("cost_gap"))


#: From this many flagged days, or from this variance in percent, an incident is more than a passing one.
LASTING_DAYS, LARGE_PCT = 3, 5.0


def discrepancy_incidents(audit: DataFrame) -> DataFrame:
    """Unbroken runs of days on which an account is flagged, with the worst variance and a severity.

    The rank of a flagged day among its account's grows by one a day within a run, so day minus rank
    names the run. A lasting incident with a large variance is 'P1', one with neither is 'P3'.
    """
    measures = [m for m, _, _ in MEASURES]
    # of equal variances the measure listed first is the greatest
    worst = F.greatest(*[F.when(F.col(f"{m}_pct").isNotNull(), F.struct(
        F.abs(f"{m}_pct").alias("pct"), F.lit(-i).alias("order"), F.lit(m).alias("metric"))) for i, m in enumerate(measures)])
    days = audit.filter("flagged").groupBy("advertiser_id", "log_date").agg(F.max(worst).alias("worst"))
    rank = F.row_number().over(Window.partitionBy("advertiser_id").orderBy("log_date"))
    runs = days.withColumn("run", F.date_sub("log_date", rank)).groupBy("advertiser_id", "run").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"),
        F.count(F.lit(1)).alias("flagged_days"), F.max("worst").alias("worst"))
    lasting = F.col("flagged_days") >= LASTING_DAYS
    large = F.coalesce(F.col("worst.pct") >= LARGE_PCT, F.lit(False))
    return runs.select(
        "advertiser_id", "first_date", "last_date", "flagged_days", F.col("worst.pct").alias("max_abs_pct"),
        F.col("worst.metric").alias("worst_metric"),
        F.when(lasting & large, "P1").when(lasting | large, "P2").otherwise("P3").alias("severity"))
