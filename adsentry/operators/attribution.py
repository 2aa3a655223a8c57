"""Multi-touch attribution of CRM deal amounts to marketing touches, and touchpoint quality audit.

Deals are reduced to one row per opportunity before any join, touches are
deduplicated on their business key, and each deal's touches are sequenced by
one window partitioned by opportunity. Credits are computed from the
sequence, the touch count and the deal's position-weight sum, so every model
sums to the deal amount.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions.exprs import floor_days, nan_to_null

BUSINESS_KEY = ["opportunity_id", "account_id", "campaign_id", "channel", "touch_date"]
FIRST_LAST_WEIGHT = 0.4
MIDDLE_WEIGHT = 0.2

# Quality issues in precedence order; a row gets the first that applies.
ISSUE_ORDER = [
    "touch_after_close", "missing_touch_date", "missing_campaign_type", "account_mismatch",
    "opportunity_not_found", "duplicate_touchpoint",
]


DEAL_ORDER = ["updated_at", "amount", "close_date", "account_id", "stage_name", "created_at"]


def latest_deals(opportunities: DataFrame) -> DataFrame:
    """One row per opportunity_id: latest updated_at (NULL oldest), then greatest amount (NaN as NULL).

    A max over a struct that leads with the ordering columns (NULL sorts
    lowest), so Spark combines versions map-side instead of ranking them in a
    window per deal.
    """
    rest = [c for c in opportunities.columns if c not in DEAL_ORDER and c != "opportunity_id"]
    ordered = opportunities.withColumn("amount", nan_to_null("amount"))
    best = F.max(F.struct(*[F.col(c) for c in DEAL_ORDER + rest])).alias("_best")
    return ordered.groupBy("opportunity_id").agg(best).select(
        "opportunity_id", *[F.col(f"_best.{c}").alias(c) for c in DEAL_ORDER + rest]
    ).select(*opportunities.columns)


def labelled_touches(touchpoints: DataFrame) -> DataFrame:
    return touchpoints.withColumns(
        {
            "campaign_type": F.coalesce("campaign_type", F.lit("Unknown")),
            "channel": F.coalesce("channel", F.lit("Unknown")),
        }
    )


def eligible_touchpoints(deals: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Distinct labelled touches on their deal (same opportunity and account), on or before the close."""
    touches = labelled_touches(touchpoints.distinct())
    d = deals.select(
        F.col("opportunity_id").alias("_d_opp"), F.col("account_id").alias("_d_acct"),
        "stage_name", "close_date", "amount",
    )
    joined = touches.join(
        d, (touches["opportunity_id"] == d["_d_opp"]) & (touches["account_id"] == d["_d_acct"]), "inner"
    ).drop("_d_opp", "_d_acct")
    on_time = F.col("close_date").isNull() | (F.col("touch_date") <= F.col("close_date"))
    return joined.filter(on_time)


def dedupe_touchpoints(touches: DataFrame) -> DataFrame:
    """Smallest touchpoint_id per business key (NULLs equal), as a min over a struct led by the id."""
    rest = [c for c in touches.columns if c not in BUSINESS_KEY and c != "touchpoint_id"]
    best = F.min(F.struct("touchpoint_id", *rest)).alias("_best")
    return touches.groupBy(*BUSINESS_KEY).agg(best).select(
        *BUSINESS_KEY, "_best.touchpoint_id", *[F.col(f"_best.{c}").alias(c) for c in rest]
    ).select(*touches.columns)


def sequence_touchpoints(touches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sequence by date (NULLs last) then id; touch count, first/last flags and days to close or as_of."""
    ordered = Window.partitionBy("opportunity_id").orderBy(F.col("touch_date").asc_nulls_last(), "touchpoint_id")
    whole = Window.partitionBy("opportunity_id")
    out = touches.withColumns(
        {
            "touch_sequence": F.row_number().over(ordered),
            "touch_count": F.count(F.lit(1)).over(whole).cast("int"),
        }
    )
    end = F.coalesce(F.col("close_date"), F.lit(as_of).cast("timestamp_ntz"))
    return out.withColumns(
        {
            "is_first_touch": F.col("touch_sequence") == 1,
            "is_last_touch": F.col("touch_sequence") == F.col("touch_count"),
            "days_before_close_or_today": floor_days("touch_date", end),
        }
    )


def _raw_position_weight() -> Column:
    n = F.col("touch_count")
    middle = F.lit(MIDDLE_WEIGHT) / F.greatest(n - 2, F.lit(1))
    return (
        F.when(n == 1, F.lit(1.0))
        .when(F.col("is_first_touch") | F.col("is_last_touch"), F.lit(FIRST_LAST_WEIGHT))
        .otherwise(middle)
    )


def assign_influence(sequenced: DataFrame) -> DataFrame:
    """First-touch, last-touch, even and position-based credit of each deal's amount."""
    amount = F.col("amount")
    whole = Window.partitionBy("opportunity_id")
    weighted = sequenced.withColumn("_raw_w", _raw_position_weight())
    weighted = weighted.withColumn("position_weight", F.col("_raw_w") / F.sum("_raw_w").over(whole)).drop("_raw_w")
    return weighted.withColumns(
        {
            "first_touch_influence": F.when(F.col("is_first_touch"), amount).otherwise(F.lit(0.0)),
            "last_touch_influence": F.when(F.col("is_last_touch"), amount).otherwise(F.lit(0.0)),
            "even_touch_influence": amount / F.col("touch_count"),
            "weighted_influence": amount * F.col("position_weight"),
        }
    )


INFLUENCE_COLUMNS = [
    "touchpoint_id", "opportunity_id", "account_id", "campaign_id", "campaign_type", "channel", "touch_date",
    "stage_name", "close_date", "amount", "touch_sequence", "touch_count", "is_first_touch", "is_last_touch",
    "days_before_close_or_today", "first_touch_influence", "last_touch_influence", "even_touch_influence",
    "position_weight", "weighted_influence",
]


def campaign_influence(opportunities: DataFrame, touchpoints: DataFrame, as_of: dt.datetime) -> DataFrame:
    deals = latest_deals(opportunities)
    touches = dedupe_touchpoints(eligible_touchpoints(deals, touchpoints))
    return assign_influence(sequence_touchpoints(touches, as_of)).select(*INFLUENCE_COLUMNS)


def _pipeline_sums() -> list[Column]:
    def s(c: str) -> Column:
        return F.sum(nan_to_null(c)).alias(c.replace("_influence", "_pipeline"))

    return [
        s("first_touch_influence"), s("last_touch_influence"), s("even_touch_influence"),
        F.sum(nan_to_null("weighted_influence")).alias("weighted_pipeline"),
    ]


def influence_summary(influence: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Touches, distinct deals and the four credit sums per group (NULL keys kept)."""
    keys = keys or ["campaign_type", "channel"]
    return influence.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("touchpoints"),
        F.count_distinct("opportunity_id").alias("opportunities"),
        *_pipeline_sums(),
    )


def top_influence(summary: DataFrame, k: int = 8) -> DataFrame:
    return summary.orderBy(F.desc_nulls_last("weighted_pipeline"), "campaign_type", "channel").limit(k)


def touchpoint_quality(opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Every touchpoint row with an issue, one issue per row by precedence; repeats kept."""
    deals = latest_deals(opportunities).select(
        F.col("opportunity_id").alias("_d_opp"), F.col("account_id").alias("_d_acct"), "close_date",
        F.lit(True).alias("_found"),
    )
    touches = labelled_touches(touchpoints)
    # counted before it is joined, so that touches with one key or none needn't meet in one task
    repeated = touches.groupBy(*[F.col(c).alias(f"_k_{c}") for c in BUSINESS_KEY]).agg(
        F.count(F.lit(1)).alias("_key_rows")).filter("_key_rows > 1")
    touches = touches.join(repeated, reduce(and_, [touches[c].eqNullSafe(repeated[f"_k_{c}"]) for c in BUSINESS_KEY]), "left")
    joined = touches.join(deals, touches["opportunity_id"] == deals["_d_opp"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    checks = {
        "touch_after_close": F.col("close_date").isNotNull() & (F.col("touch_date") > F.col("close_date")),
        "missing_touch_date": F.col("touch_date").isNull(),
        "missing_campaign_type": F.col("campaign_type") == "Unknown",
        "account_mismatch": found & ~F.col("account_id").eqNullSafe(F.col("_d_acct")),
        "opportunity_not_found": ~found,
        "duplicate_touchpoint": F.col("_key_rows") > 1,
    }
    issue = F.lit(None).cast("string")
    for name in reversed(ISSUE_ORDER):
        issue = F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)).otherwise(issue)
    return joined.withColumn("issue_type", issue).filter(F.col("issue_type").isNotNull()).select(
        "touchpoint_id", "opportunity_id", "account_id", "campaign_id", "campaign_type", "channel", "touch_date",
        "issue_type",
    )


def quality_issue_counts(quality: DataFrame) -> DataFrame:
    return quality.groupBy("issue_type").agg(F.count(F.lit(1)).alias("row_count"))
