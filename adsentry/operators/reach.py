"""Reach and frequency over the auction log.

Every distribution starts from impressions per (group, user), which Spark
builds with a map-side partial aggregation, so a heavy line item or user is
combined before the shuffle. Reach is never added across windows: overlapping
windows are re-aggregated from user grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions.exprs import safe_div
from adsentry.operators.running import running_totals

THRESHOLDS = list(range(1, 51))
REQUIRED_LOG_COLUMNS = ["request_time", "line_item_id", "uniq_imp_id", "has_won"]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing required columns: {missing}")


def won_rows(log: DataFrame) -> DataFrame:
    """Rows that delivered an impression; replays count."""
    return log.filter(F.col("has_won") > 0)


def line_item_names(campaigns: DataFrame) -> DataFrame:
    """(cg_id, cg_name): greatest line-item name per line item."""
    return campaigns.groupBy(F.col("line_item_id").alias("cg_id")).agg(F.max("line_item_name").alias("cg_name"))


def with_cg_name(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names, "cg_id", "left")


def user_frequency(won: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Impressions per group and non-NULL user."""
    group_cols = group_cols or ["cg_id"]
    src = won if "cg_id" in won.columns else won.withColumn("cg_id", F.col("line_item_id"))
    return (
        src.filter(F.col("uniq_imp_id").isNotNull())
        .groupBy(*group_cols, "uniq_imp_id")
        .agg(F.sum("has_won").cast("bigint").alias("imps"))
    )


def reach_frequency(won: DataFrame) -> DataFrame:
    """Reach (distinct users), impressions and frequency = rows / reach, per line item.

    Rows with a NULL user count towards frequency but not towards reach.
    """
    per_user = won.groupBy(F.col("line_item_id").alias("cg_id"), "uniq_imp_id").agg(
        F.sum("has_won").alias("imps"), F.count(F.lit(1)).alias("rows")
    )
    agg = per_user.groupBy("cg_id").agg(
        F.count("uniq_imp_id").alias("reach"),
        F.sum("imps").cast("bigint").alias("impressions"),
        F.sum("rows").alias("rows"),
    )
    return agg.select("cg_id", "reach", "impressions", safe_div("rows", "reach").alias("frequency"))


def frequency_histogram(user_freq: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Users per exact impression count, in long form."""
    group_cols = group_cols or ["cg_id"]
    return user_freq.groupBy(*group_cols, "imps").agg(F.count(F.lit(1)).alias("users"))


def bucket_name(k: int) -> str:
    return f"freq_{k}_plus"


def frequency_cumulative(user_freq: DataFrame, group_cols: list[str] | None = None,
                         thresholds: list[int] = THRESHOLDS) -> DataFrame:
    """Reach, impressions, average and users with at least k impressions, in one conditional aggregate."""
    group_cols = group_cols or ["cg_id"]
    buckets = [F.count_if(F.col("imps") >= k).alias(bucket_name(k)) for k in thresholds]
    agg = user_freq.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("reach"), F.sum("imps").cast("bigint").alias("impressions"), *buckets
    )
    return agg.select(
        *group_cols, "reach", safe_div("impressions", "reach").alias("avg_imp_per_user"), "impressions",
        *[bucket_name(k) for k in thresholds],
    )


def observed_counts(user_freq: DataFrame) -> list[int]:
    """The distinct impression counts present; bounded by the largest frequency, not by the data size."""
    return sorted(r[0] for r in user_freq.select("imps").distinct().collect())


def frequency_exact(user_freq: DataFrame, counts: list[int], group_cols: list[str] | None = None) -> DataFrame:
    """One `Nx` column per observed count N: users with exactly N impressions (0 when none)."""
    group_cols = group_cols or ["cg_id"]
    base = user_freq.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("reach"), F.sum("imps").cast("bigint").alias("impressions")
    )
    wide = (
        user_freq.groupBy(*group_cols)
        .pivot("imps", counts)
        .agg(F.count(F.lit(1)))
        .na.fill(0, subset=[str(c) for c in counts])
    )
    wide = wide.select(*group_cols, *[F.col(f"`{c}`").cast("bigint").alias(f"{c}x") for c in counts])
    return base.join(wide, group_cols, "left").select(
        *group_cols, "reach", safe_div("impressions", "reach").alias("avg_imp_per_user"), "impressions",
        *[f"{c}x" for c in counts],
    )


def window_labels(windows: list[tuple[str, dt.date, dt.date]], day: str | Column = "local_date") -> Column:
    """Array of the labels of the (label, first, last) windows that contain `day` (inclusive bounds)."""
    day = F.col(day) if isinstance(day, str) else day
    specs = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(first).alias("first"), F.lit(last).alias("last"))
        for label, first, last in windows
    ])
    inside = F.filter(specs, lambda w: (day >= w["first"]) & (day <= w["last"]))
    return F.transform(inside, lambda w: w["label"])


def windowed_user_frequency(won_local: DataFrame, windows: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """Impressions per (window, cg_id, user), from per-day user totals exploded into their windows."""
    daily = (
        won_local.filter(F.col("uniq_imp_id").isNotNull())
        .groupBy(F.col("line_item_id").alias("cg_id"), "uniq_imp_id", "local_date")
        .agg(F.sum("has_won").alias("imps"))
    )
    exploded = daily.withColumn("window", F.explode(window_labels(windows)))
    return exploded.groupBy("window", "cg_id", "uniq_imp_id").agg(F.sum("imps").cast("bigint").alias("imps"))


def window_order(windows: list[tuple[str, dt.date, dt.date]]) -> Column:
    """Position of a window label in the listed order."""
    expr = F.lit(None).cast("int")
    for i, (label, _, _) in reversed(list(enumerate(windows))):
        expr = F.when(F.col("window") == label, F.lit(i)).otherwise(expr)
    return expr


def trailing_window(won_local: DataFrame, days: int = 7, end: dt.date | None = None) -> DataFrame:
    """Rows whose local_date lies in [end - days, end); end defaults to the latest local_date."""
    if end is None:
        end = won_local.agg(F.max("local_date")).first()[0]
    if end is None:
        return won_local.limit(0)
    start = end - dt.timedelta(days=days)
    return won_local.filter((F.col("local_date") >= F.lit(start)) & (F.col("local_date") < F.lit(end)))


def delivery_span(won_local: DataFrame) -> DataFrame:
    return won_local.groupBy(F.col("line_item_id").alias("cg_id")).agg(
        F.sum("has_won").cast("bigint").alias("impressions"),
        F.min("local_date").alias("first_delivery_date"),
        F.max("local_date").alias("last_delivery_date"),
    )


def daily_cumulative_reach(won_local: DataFrame) -> DataFrame:
    """Reach accumulated through each delivery day, from each user's first day (no per-day re-counting)."""
    daily = won_local.groupBy("line_item_id", "local_date").agg(F.count(F.lit(1)).alias("rows"))
    first_seen = (
        won_local.filter(F.col("uniq_imp_id").isNotNull())
        .groupBy("line_item_id", "uniq_imp_id")
        .agg(F.min("local_date").alias("local_date"))
        .groupBy("line_item_id", "local_date")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    running = Window.partitionBy("line_item_id").orderBy("local_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = daily.join(first_seen, ["line_item_id", "local_date"], "left").fillna(0, subset=["new_users"])
    return joined.select(
        "line_item_id", "local_date",
        F.sum("new_users").over(running).cast("bigint").alias("cumulative_reach"),
        F.col("new_users").cast("bigint").alias("new_users"),
        F.sum("rows").over(running).cast("bigint").alias("cumulative_impressions"),
    )


def approx_reach(won: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per line item; impressions exact."""
    return won.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("uniq_imp_id", rsd).cast("bigint").alias("approx_reach"),
    )


def approx_frequency_quantiles(user_freq: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of impressions per user, from a mergeable quantile summary."""
    q = F.percentile_approx("imps", [0.5, 0.9, 0.99], accuracy)
    return user_freq.groupBy("cg_id").agg(F.count(F.lit(1)).alias("users"), q.alias("_q")).select(
        "cg_id", "users",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_daily_cumulative_reach(won_local: DataFrame, lg_k: int = 14) -> DataFrame:
    """Running union of per-day HLL sketches: cumulative reach without keeping user ids per day."""
    daily = won_local.groupBy("line_item_id", "local_date").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("uniq_imp_id", lg_k).alias("sketch")
    )
    running = Window.partitionBy("line_item_id").orderBy("local_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "line_item_id", "local_date",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running)).cast("bigint").alias("approx_cumulative_reach"),
        F.sum("rows").over(running).cast("bigint").alias("cumulative_impressions"),
    )


def cap_periods(caps: DataFrame) -> DataFrame:
    """(cap_line_item, max_impressions, valid_from, valid_to): each setting until the next one, whose day is excluded.

    Of several settings for one day the smallest holds; a NULL one lifts the cap. Undated settings are ignored.
    """
    settings = caps.filter("valid_from is not null").groupBy(F.col("line_item_id").alias("cap_line_item"), "valid_from").agg(
        F.min("max_impressions").alias("max_impressions"))
    following = F.lead("valid_from").over(Window.partitionBy("cap_line_item").orderBy("valid_from"))
    return settings.withColumn("valid_to", following).filter("max_impressions is not null")


def frequency_cap_breaches(won_local: DataFrame, caps: DataFrame) -> DataFrame:
    """Per capped line item and local day: users, impressions, users over the cap and impressions above it.

    `won_local` has auction_id, line_item_id, local_date, uniq_imp_id and has_won; replayed auctions count once.
    """
    columns = ["line_item_id", "local_date", "uniq_imp_id", "has_won"]
    once = won_local.filter("uniq_imp_id is not null").groupBy("auction_id").agg(F.min(F.struct(*columns)).alias("r")).select("r.*")
    per_user = once.groupBy("line_item_id", "local_date", "uniq_imp_id").agg(F.sum("has_won").alias("imps"))
    holds = (F.col("line_item_id") == F.col("cap_line_item")) & (F.col("local_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("local_date") < F.col("valid_to")))
    over = F.greatest(F.col("imps") - F.col("max_impressions"), F.lit(0))
    return per_user.join(cap_periods(caps), holds).groupBy("line_item_id", "local_date", "max_impressions").agg(
        F.count(F.lit(1)).alias("users"), F.sum("imps").alias("impressions"),
        F.count_if(over > 0).alias("users_over_cap"), F.sum(over).alias("impressions_over_cap"))


def exposure_response(log: DataFrame) -> DataFrame:
    """Per line item and exposure number: impressions, clicks, conversions, cost and their rates.

    A user's impressions of a line item are numbered in time, ties by auction id, without an upper limit. Replayed
    rows are copies and count once. Numbers run on from day to day, so that a user with very
    many impressions is spread over their days.
    """
    won = won_rows(log).filter(F.col("uniq_imp_id").isNotNull()).select(
        F.struct("line_item_id", "uniq_imp_id").alias("viewer"), "auction_id", "request_time", "has_click", "has_conv", "cost",
    ).distinct().withColumn("day", F.col("request_time").cast("date"))
    numbered = running_totals(won, "viewer", "day", [F.col("request_time"), F.col("auction_id")], {"exposure": ("sum", F.lit(1).cast("long"))})
    out = numbered.groupBy(F.col("viewer.line_item_id").alias("line_item_id"), "exposure").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("has_click") == 1).alias("clicks"),
        F.count_if(F.col("has_conv") == 1).alias("conversions"), (F.sum("cost") / F.lit(1e6)).alias("cost"))
    return out.withColumns({"click_rate": F.col("clicks") / F.col("impressions"),
                            "conversion_rate": F.col("conversions") / F.col("impressions")})


def line_item_overlap(log: DataFrame) -> DataFrame:
    """Per account and pair of its line items with users in common: users of each, of both, and the shared part of the smaller.

    Users who saw the same line items are counted first, so a pair is formed once for each distinct set
    of line items, not once for each user.
    """
    seen = won_rows(log).filter(F.col("uniq_imp_id").isNotNull()).select("advertiser_id", "line_item_id", "uniq_imp_id").distinct()
    sets = seen.groupBy("advertiser_id", "uniq_imp_id").agg(F.array_sort(F.collect_list("line_item_id")).alias("items")).groupBy(
        "advertiser_id", "items").agg(F.count(F.lit(1)).alias("users"))
    reached = seen.groupBy("advertiser_id", "line_item_id").agg(F.count(F.lit(1)).alias("users"))
    # each item with those after it in the set; the two steps keep one set's pairs from being held at once
    pairs = sets.filter(F.size("items") > 1).select("advertiser_id", "users", "items", F.posexplode("items").alias("i", "line_item_a")).select(
        "advertiser_id", "users", "line_item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("line_item_b"))
    shared = pairs.groupBy("advertiser_id", "line_item_a", "line_item_b").agg(F.sum("users").alias("shared_users"))
    of = lambda side: reached.select("advertiser_id", F.col("line_item_id").alias(f"line_item_{side}"), F.col("users").alias(f"users_{side}"))
    return shared.join(of("a"), ["advertiser_id", "line_item_a"]).join(of("b"), ["advertiser_id", "line_item_b"]).select(
        "advertiser_id", "line_item_a", "line_item_b", "users_a", "users_b", "shared_users",
        (F.col("shared_users") / F.least("users_a", "users_b")).alias("overlap_share"))
