"""Event-level export: local-day windows, request-driven column shaping and delivery formatting."""

from __future__ import annotations

import re
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsentry.functions.exprs import epoch_micros_to_timestamp, micros_to_units
from adsentry.functions.zones import coarse_utc_filter, local_days_filter, local_time_columns, to_local, with_zone
from adsentry.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy, truncate_to_hour

# Money metrics stored in micro-units, converted to units on export.
MONEY_METRICS = [
    "cost", "cost_usd", "line_item_conversion_revenue_deduped", "advertiser_conversion_revenue_deduped",
    "campaign_conversion_revenue", "stats_revenue", "stats_profit", "ltconv_revenue", "stats_tp_cpm_cost",
    "stats_tp_cpc_cost", "en_pl_margin",
]

# Metrics that are not flags; every column with has_ in its name is a metric too.
NAMED_METRICS = ["cost", "win_price", "bid_price"]

# Metrics holding times: never zero-filled, so a missing time does not become 1970.
TIME_METRICS = ["stats_click_time", "stats_imp_time"]

# Column names that are time-like whatever their suffix.
KNOWN_TIME_COLUMNS = [
    "request_time", "request_date", "request_hour", "timestamp", "ltconv_start_time", "ltconv_end_time",
    "email_event_timestamp", "email_sent_timestamp", "local_visit_timestamp", "stats_click_time", "stats_imp_time",
]
TIME_WORDS = {"time", "date", "timestamp"}
PARSE_SHARE = 0.70
DELIVERY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_metric(name: str) -> bool:
    return name in NAMED_METRICS or "has_" in name or name in MONEY_METRICS


def catalog_of(columns: list[str]) -> tuple[list[str], list[str]]:
    """(dimensions, metrics) of an export's available columns."""
    metrics = [c for c in columns if is_metric(c)]
    return [c for c in columns if c not in metrics], metrics


def local_window_events(
    log: DataFrame,
    zones: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    policy: PrivacyPolicy = DEFAULT_POLICY,
    need_latlong: bool = False,
) -> DataFrame:
    """Privacy-masked log rows for whole local days first_day..last_day of each account's zone,
    with local request time, day and hour.

    A literal UTC range one day wider than any zone offset reaches the Parquet
    scan; the exact per-zone bounds are applied after the zone join.
    """
    scoped = log.filter(coarse_utc_filter(first_day, last_day))
    masked = apply_privacy(scoped, policy, need_latlong=need_latlong)
    zoned = with_zone(masked, zones).filter(local_days_filter(first_day, last_day))
    return local_time_columns(zoned).drop("zone_id")


# Entity filter levels and the log column each one filters on; any other level filters on the account.
FILTER_COLUMNS = {
    "creative": "nativead_id",
    "campaign": "campaign_id",
    "line_item": "line_item_id",
    "sub_advertiser": "sub_advertiser_id",
}


def entity_filter(
    log: DataFrame, level: str | None, ids: list[int] | tuple[int, ...], account_id: int | None
) -> DataFrame:
    """IN-list on creative, campaign, line item or sub-advertiser; any other level keeps the account's rows."""
    if level in FILTER_COLUMNS and ids:
        return log.filter(F.col(FILTER_COLUMNS[level]).isin(*ids))
    if account_id is not None:
        return log.filter(F.col("advertiser_id") == account_id)
    return log


def activity_filter(log: DataFrame) -> DataFrame:
    """Rows that were won, clicked or converted."""
    return log.filter((F.col("has_won") == 1) | (F.col("has_click") == 1) | (F.col("has_conv") == 1))


def sample_rows(df: DataFrame, n: int = 20, order: str = "auction_id") -> DataFrame:
    """The first n rows by a key: a per-partition top-n, merged, never a full sort."""
    return df.orderBy(order).limit(n)


def parse_requested(spec: str | list[str]) -> list[str]:
    if isinstance(spec, str):
        spec = spec.split(",")
    return [c.strip() for c in spec if c.strip()]


def parse_renames(spec: str) -> dict[str, str]:
    """'old:new,...' → {old: new}; malformed pairs are skipped."""
    out: dict[str, str] = {}
    for pair in (spec or "").split(","):
        parts = pair.split(":")
        if len(parts) != 2:
            continue
        old, new = parts[0].strip(), parts[1].strip()
        if old and new:
            out[old] = new
    return out


def select_catalog_columns(df: DataFrame, requested: list[str], catalog: tuple[list[str], list[str]] | None = None
                           ) -> list[str]:
    """Requested names found in the catalog and the frame: dimensions first, then metrics, each in request order."""
    dims, mets = catalog or catalog_of(df.columns)
    have = set(df.columns)
    kept_dims = [c for c in requested if c in dims and c in have]
    kept_mets = [c for c in requested if c in mets and c in have]
    return list(dict.fromkeys(kept_dims + kept_mets))


def request_catalog(spark: SparkSession, columns: list[str], deliverable: list[str]) -> DataFrame:
    """The names that a request may hold, as a table: their kind, whether they are converted money, and whether an
    ordinary export can deliver them. `columns` are those of the log and derived ones."""
    rows = [(c, "metric" if is_metric(c) else "dimension", c in MONEY_METRICS, c in deliverable) for c in columns]
    return spark.createDataFrame(rows, "column_name string, kind string, is_money boolean, is_requestable boolean")


def hourly_events(log: DataFrame, zones: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY) -> DataFrame:
    """Masked log rows for recipients who may not see exact times: request_time is the start of its local hour."""
    coarse = truncate_to_hour(with_zone(apply_privacy(log, policy), zones), "zone_id")
    return coarse.withColumn("request_time", to_local("request_time")).drop("zone_id")


def coerce_metrics(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Metrics made numeric: unparseable or NULL becomes 0 (time metrics excepted)."""
    changes: dict[str, Column] = {}
    types = dict(df.dtypes)
    for c in metrics:
        if c in TIME_METRICS:
            continue
        if types[c] in ("string",):
            changes[c] = F.coalesce(F.col(c).try_cast("double"), F.lit(0.0))
        else:
            changes[c] = F.coalesce(F.col(c), F.lit(0))
    return df.withColumns(changes)


def micros_metrics_to_units(df: DataFrame, metrics: list[str] = MONEY_METRICS) -> DataFrame:
    return df.withColumns({c: micros_to_units(c) for c in metrics if c in df.columns})


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """All renames at once on the original names (nothing chains); absent names are skipped."""
    names = [renames.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renames give duplicate column names: {names}")
    return df.select([F.col(c).alias(n) for c, n in zip(df.columns, names)])


def shape_export(df: DataFrame, requested: str | list[str], renames: str = "",
                 catalog: tuple[list[str], list[str]] | None = None) -> DataFrame:
    """Keep catalog columns (dimensions, then metrics), zero-fill metrics, convert money, rename."""
    cols = select_catalog_columns(df, parse_requested(requested), catalog)
    _, mets = catalog or catalog_of(df.columns)
    out = df.select(*cols)
    kept_metrics = [c for c in cols if c in mets]
    out = micros_metrics_to_units(coerce_metrics(out, kept_metrics), [c for c in MONEY_METRICS if c in kept_metrics])
    return rename_columns(out, parse_renames(renames))


def is_time_like(name: str) -> bool:
    low = name.lower()
    return (
        low in KNOWN_TIME_COLUMNS
        or low.endswith("_time")
        or low.endswith("_date")
        or any(word in TIME_WORDS for word in re.split(r"\W+", low))
    )


def _parsed(field: T.StructField) -> Column | None:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c.try_cast("timestamp_ntz")
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
        return epoch_micros_to_timestamp(c)
    return None


def normalize_time_columns(df: DataFrame, share: float = PARSE_SHARE) -> DataFrame:
    """Time-like columns as 'yyyy-MM-dd HH:mm:ss' text; text and epoch-microsecond columns convert only
    when more than `share` of all rows parse. One small aggregate measures every parse rate at once."""
    fields = [f for f in df.schema.fields if is_time_like(f.name)]
    changes: dict[str, Column] = {}
    candidates: dict[str, Column] = {}
    for f in fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            changes[f.name] = F.date_format(F.col(f.name).cast("timestamp_ntz"), DELIVERY_TIME_FORMAT)
        else:
            parsed = _parsed(f)
            if parsed is not None:
                candidates[f.name] = parsed
    if candidates:
        row = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(p).alias(name) for name, p in candidates.items()],
        ).first()
        total = row["_rows"]
        for name, parsed in candidates.items():
            if total and row[name] / total > share:
                changes[name] = F.date_format(parsed, DELIVERY_TIME_FORMAT)
    return df.withColumns(changes) if changes else df
