"""Credit of conversion values by removal effect: what would be lost if users never met a kind of campaign.

A journey is what a user met since the previous conversion. All journeys together give a Markov chain from
a start through kinds of campaigns to "converted" or "lost". Only its table of counted steps, whose size depends on
the number of kinds and not on that of users, reaches the task that solves it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsentry.operators.credit import number
from adsentry.operators.paths import BUCKET_SECONDS, LOOKBACK_DAYS, time_bucket, touch_rows, with_campaign
from adsentry.operators.running import running_totals

JOURNEY = ["user", "moment", "conversion"]
CREDIT_SCHEMA = ("campaign_type string, channel string, touches bigint, removal_effect double, credit_share double, "
                 "credited_value double")


def journey_touches(touches: DataFrame, conversions: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """`touches` (user, at, event_id, ...) with the conversion that ends their journey: moment, conversion and value.

    `conversions` has user, moment, conversion (an id) and value. A touch belongs to the user's next conversion, one at
    the same time included, and of several at one time to that with the smallest id. These columns are NULL where none
    follows. Touches over `lookback_days` before their conversion are left out.
    """
    ending = F.struct("moment", "conversion", "value")
    stream = touches.withColumn("ending", F.lit(None).cast("struct<moment:timestamp_ntz,conversion:string,value:double>")).unionByName(
        conversions.select("user", F.col("moment").alias("at"), ending.alias("ending")), allowMissingColumns=True)
    stream = stream.withColumns({"bucket": time_bucket("at", bucket_seconds), "is_touch": F.col("ending").isNull()})
    # from the last event to the first, conversions come before touches of the same time
    placed = running_totals(stream, "user", "bucket", [F.col("at").desc(), F.col("is_touch")],
                            {"next": ("min", F.col("ending"))}, backwards=True)
    found = placed.filter("is_touch").select(*touches.columns, "bucket", "next.*")
    oldest = F.col("moment") - F.make_dt_interval(F.lit(lookback_days))
    return found.filter(F.col("moment").isNull() | (F.col("at") >= oldest))


def journey_steps(touches: DataFrame) -> DataFrame:
    """How often journeys go from one state to the next: source, target, converted, steps and value.

    `touches` has the columns of `journey_touches` and a `state`. A NULL source is the start and a NULL target the end,
    where `converted` tells how the journey ended and `value` adds up what it was worth. Touches are ordered
    within each time bucket and buckets within each journey, so a long journey isn't one task's work.
    """
    order = ["at", "event_id", "state"]
    within = Window.partitionBy(*JOURNEY, "bucket").orderBy(*order)
    inner = touches.select(F.lag("state").over(within).alias("source"), F.col("state").alias("target")).filter("source is not null")
    spans = touches.groupBy(*JOURNEY, "bucket").agg(
        F.min_by("state", F.struct(*order)).alias("first"), F.max_by("state", F.struct(*order)).alias("last"),
        F.max("value").alias("value"))
    across = Window.partitionBy(*JOURNEY).orderBy("bucket")
    linked = spans.withColumns({"before": F.lag("last").over(across), "is_end": F.lead("bucket").over(across).isNull()})
    entries = linked.select(F.col("before").alias("source"), F.col("first").alias("target"))
    ends = linked.filter("is_end").select(F.col("last").alias("source"), F.col("moment").isNotNull().alias("converted"), "value")
    steps = inner.unionByName(entries).unionByName(ends, allowMissingColumns=True)
    return steps.groupBy("source", "target", "converted").agg(F.count(F.lit(1)).alias("steps"), F.sum("value").alias("value"))


def removal_effects(steps: np.ndarray, entries: np.ndarray, converted: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """Share of conversions lost when entering a state means lost, for each state; NaN when nothing converts.

    `steps` counts moves between states, `entries` those from the start, `converted` and `lost` those to the two ends.
    Whoever converts without meeting a state isn't touched by its removal, so the loss is the chance to ever
    reach the state times the chance to convert from there.
    """
    leaving = steps.sum(axis=1) + converted + lost
    visits = np.linalg.inv(np.eye(len(steps)) - steps / leaving[:, None])
    start = entries / entries.sum()
    reached = start @ visits / np.diag(visits)
    converts = visits @ (converted / leaving)
    if not converted.any():
        return np.full(len(steps), np.nan)
    return reached * converts / (start @ converts)


def _credit_of_steps(steps: pd.DataFrame) -> pd.DataFrame:
    kinds = ["type", "channel"]
    is_start, is_end = steps["source_type"].isna(), steps["target_type"].isna()
    source = pd.MultiIndex.from_frame(steps[["source_type", "source_channel"]], names=kinds)
    target = pd.MultiIndex.from_frame(steps[["target_type", "target_channel"]], names=kinds)
    states = target[~is_end].unique()
    rows, columns, n = states.get_indexer(source), states.get_indexer(target), steps["steps"].to_numpy(float)
    moves, entries, converted, lost = np.zeros((len(states),) * 2), *np.zeros((3, len(states)))
    inner, won = ~(is_start | is_end).to_numpy(), steps["converted"].eq(True).to_numpy()
    moves[rows[inner], columns[inner]] = n[inner]
    entries[columns[is_start]] = n[is_start]
    converted[rows[is_end & won]] = n[is_end & won]
    lost[rows[is_end & ~won]] = n[is_end & ~won]
    effect = removal_effects(moves, entries, converted, lost)
    share = effect / effect.sum()
    return pd.DataFrame({
        "campaign_type": states.get_level_values(0), "channel": states.get_level_values(1),
        "touches": (moves.sum(axis=0) + entries).astype("int64"), "removal_effect": effect, "credit_share": share,
        "credited_value": np.nan_to_num(share) * steps["value"].sum()})


def removal_credit(cleaned: DataFrame, conversions: DataFrame, campaigns: DataFrame,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Conversion value credited to each campaign type and channel by its removal effect.

    `conversions` are deduplicated ones and `campaigns` the cleaned dimension. Users without an id are left out.
    When no journey converts, effects and shares are NULL and values 0; without touches there are no rows.
    """
    touches = with_campaign(touch_rows(cleaned).filter(F.col("anonymous_user_id").isNotNull()).select(
        F.col("anonymous_user_id").alias("user"), F.col("event_at").alias("at"), "event_id", "campaign_id"), campaigns)
    endings = conversions.filter(F.col("anonymous_user_id").isNotNull()).select(
        F.col("anonymous_user_id").alias("user"), F.col("conversion_at").alias("moment"),
        F.col("source_event_id").alias("conversion"), number("conversion_value").alias("value"))
    states = touches.select("user", "at", "event_id", F.struct("campaign_type", "channel").alias("state"))
    steps = journey_steps(journey_touches(states, endings, lookback_days)).select(
        F.col("source.campaign_type").alias("source_type"), F.col("source.channel").alias("source_channel"),
        F.col("target.campaign_type").alias("target_type"), F.col("target.channel").alias("target_channel"),
        "converted", "steps", "value")
    return steps.groupBy().applyInPandas(_credit_of_steps, CREDIT_SCHEMA)
