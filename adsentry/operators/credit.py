"""Credit of conversion values to the touches before them, without pairing touches and conversions.

A conversion's path is a range of positions in its user's touches. First and last touches are found by
position. A share that all touches of a path earn is added where the path begins and taken off behind its end,
so the running total of these changes is what each touch earns from all conversions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.operators.paths import BUCKET_SECONDS, LOOKBACK_DAYS, touch_rows, with_window_ends
from adsentry.operators.running import running_totals

#: Weights of the first, the last and all other touches together under the position-based model.
FIRST_WEIGHT, LAST_WEIGHT, MIDDLE_WEIGHT = 0.4, 0.4, 0.2
MODELS = ["first_touch_value", "last_touch_value", "even_touch_value", "weighted_value"]
#: Positions that are dealt to one task together.
POSITION_BLOCK = 10_000
#: Shares are summed as decimals: whatever is added and later taken off leaves exactly nothing.
SHARE = "decimal(38,12)"


def number(column: str) -> Column:
    """A double, with 0 for NULL and NaN."""
    return F.coalesce(F.when(~F.isnan(column), F.col(column)), F.lit(0.0))


def _share(value: Column) -> Column:
    return F.coalesce(value.try_cast(SHARE), F.lit(0).cast(SHARE))


def position_changes(paths: DataFrame) -> DataFrame:
    """Per user and position of a touch: values earned there alone, and changes of the shares from there on.

    `paths` has user, value and the positions `first` to `last` of its touches.
    """
    n, value = F.col("last") - F.col("first") + 1, F.col("value")
    weights = F.when(n == 1, F.lit(FIRST_WEIGHT)).when(n == 2, F.lit(FIRST_WEIGHT + LAST_WEIGHT)).otherwise(
        F.lit(FIRST_WEIGHT + LAST_WEIGHT + MIDDLE_WEIGHT))
    middle = F.when(n > 2, value * MIDDLE_WEIGHT / weights / (n - 2)).otherwise(F.lit(0.0))
    shares = paths.select(
        "user", "first", "last", _share(value).alias("value"), _share(value / n).alias("even"), _share(middle).alias("middle"),
        _share(value * FIRST_WEIGHT / weights).alias("at_first"),
        _share(F.when(n > 1, value * LAST_WEIGHT / weights).otherwise(F.lit(0.0))).alias("at_last"))
    none = F.lit(0).cast(SHARE)

    def at(position: Column, first=none, last=none, end=none, even=none, middle=none) -> Column:
        return F.struct(position.alias("position"), first.alias("first_touch_value"), last.alias("last_touch_value"),
                        end.alias("end_value"), even.alias("even"), middle.alias("middle"))

    c = F.col
    # the middle share runs over the whole path, so its two ends earn that much less on top
    changes = shares.select("user", F.explode(F.array(
        at(c("first"), first=c("value"), end=c("at_first") - c("middle"), even=c("even"), middle=c("middle")),
        at(c("last"), last=c("value"), end=F.when(c("last") > c("first"), c("at_last") - c("middle")).otherwise(none)),
        at(c("last") + 1, even=-c("even"), middle=-c("middle")),
    )).alias("x")).select("user", "x.*")
    return changes.groupBy("user", "position").agg(*[
        F.sum(m).cast(SHARE).alias(m) for m in ("first_touch_value", "last_touch_value", "end_value", "even", "middle")])


def touch_credit(touches: DataFrame, conversions: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """`touches` (user, at, event_id, ...) of users that converted, each with its credit under the four models.

    `conversions` has user, moment and value. A path holds the user's touches in [moment - lookback_days, moment],
    in the order of `at` and `event_id`. Touches that earn nothing have zeros; conversions without
    touches give no credit.
    """
    # conversions of one user and time have one path, and credit adds up
    moments = conversions.filter(F.col("user").isNotNull()).groupBy("user", "moment").agg(F.sum("value").alias("value"))
    own = touches.join(moments.select("user").distinct(), "user", "left_semi")
    stream = with_window_ends(own, moments, lookback_days, bucket_seconds)
    placed = running_totals(stream, "user", "bucket", [F.col("at"), F.col("probe"), F.col("event_id")],
                            {"position": ("sum", (F.col("probe") == 0).cast("long"))})
    ends = placed.filter("probe <> 0").groupBy("user", "moment").agg(
        (F.min("position") + 1).alias("first"), F.max("position").alias("last")).filter(F.col("first") <= F.col("last"))
    changes = position_changes(ends.join(moments, ["user", "moment"]))
    earned = ["first_touch_value", "last_touch_value", "end_value", "even", "middle"]
    rows = placed.filter("probe = 0").select(*touches.columns, "position").join(changes, ["user", "position"], "left")
    rows = rows.fillna(0, earned).withColumn("block", F.expr(f"position div {POSITION_BLOCK}"))
    credited = running_totals(rows, "user", "block", [F.col("position")], {
        "even_touch_value": ("sum", F.col("even")), "shared": ("sum", F.col("middle"))})
    return credited.withColumn("weighted_value", F.col("end_value") + F.col("shared")).select(*touches.columns, *MODELS)


def credit_by_campaign(cleaned: DataFrame, conversions: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per campaign with touches (NULL is one group): credited conversion value under each model, and media cost.

    `conversions` are deduplicated ones. All four models share out the same total.
    """
    touches = touch_rows(cleaned)
    credit = touch_credit(
        touches.filter(F.col("anonymous_user_id").isNotNull()).select(
            F.col("anonymous_user_id").alias("user"), F.col("event_at").alias("at"), "event_id", "campaign_id"),
        conversions.select(F.col("anonymous_user_id").alias("user"), F.col("conversion_at").alias("moment"),
                           number("conversion_value").alias("value")), lookback_days)
    earned = credit.groupBy("campaign_id").agg(*[F.sum(m).cast("double").alias(m) for m in MODELS])
    spent = touches.groupBy("campaign_id").agg((F.sum(number("cost_micros")) / 1e6).alias("media_cost"))
    both = earned.unionByName(spent, allowMissingColumns=True)
    return both.groupBy("campaign_id").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in (*MODELS, "media_cost")])
