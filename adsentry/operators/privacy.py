"""The data-sharing privacy policy, as column expressions applied before any projection.

Masks read country, region, network, opt-out and conversion columns, so the
policy runs on the full log row first; requested columns, custom expressions
and renames come after it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Countries whose traffic may be shared with identifiers (lower-case ISO codes).
ALLOWED_COUNTRIES = (
    "in us pk ng bd de gb fr it ke es sa pe my au cl nl cz pt se ae ch lb sg no nz kw jm bn ca"
).split()

# Fields never shared: device identifiers, prices, margins, order id, email address.
NEVER_SHARED = [
    "device_id_sha", "device_id_md5", "device_ifa", "win_price", "bid_price", "bid_reduction", "margin",
    "margin_adjusted", "conv_order_id", "email_recipient_address", "bid_price_prered", "win_price_prered",
]

# Identifier columns set to NULL for restricted traffic (besides the IP address rule).
MASKED_IDENTIFIERS = [
    "device_id", "last_ip", "user_agent", "liveramp_id", "request_duid", "most_associated_duid",
    "most_associated_ip", "most_associated_duid_tier", "request_duid_hashed", "most_associated_duid_hashed",
    "most_associated_ip_hashed", "hashed_ip", "click_req_ip", "cookie_req_ip", "win_notice_ip",
]

# A conversion on any of these flags lets the hashed IP address through, even for restricted traffic.
CONVERSION_FLAGS = [
    "has_conv", "has_secondary_conversion", "has_ltconv", "has_s_ltconv",
    "line_item_has_secondary_conversion_deduped", "advertiser_has_secondary_conversion_deduped",
]

RESTRICTED_NETWORK = 211
# US regions whose coordinates are never shared; NULL and blank count as unknown.
US_NO_GEO_REGIONS = ["ct", "va", ""]
# Zip code characters kept per country.
ZIP_PREFIX = {"us": 5, "ca": 3}


@dataclass(frozen=True)
class PrivacyPolicy:
    allowed_countries: tuple[str, ...] = tuple(ALLOWED_COUNTRIES)
    restricted_network: int = RESTRICTED_NETWORK
    never_shared: tuple[str, ...] = tuple(NEVER_SHARED)
    masked_identifiers: tuple[str, ...] = tuple(MASKED_IDENTIFIERS)
    conversion_flags: tuple[str, ...] = tuple(CONVERSION_FLAGS)
    zip_prefix: dict = field(default_factory=lambda: dict(ZIP_PREFIX))
    us_no_geo_regions: tuple[str, ...] = tuple(US_NO_GEO_REGIONS)


DEFAULT_POLICY = PrivacyPolicy()
POLICY_INPUTS = ["country", "network_id", "device_dnt"]


def is_restricted(policy: PrivacyPolicy = DEFAULT_POLICY) -> Column:
    """Country NULL, blank or outside the allow-list, the restricted network, or do-not-track."""
    country = F.col("country")
    bad_country = country.isNull() | ~country.isin(*policy.allowed_countries)
    return (
        bad_country
        | F.coalesce(F.col("network_id") == policy.restricted_network, F.lit(False))
        | F.coalesce(F.col("device_dnt") == 1, F.lit(False))
    )


def has_any_conversion(df: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY) -> Column:
    flags = [F.coalesce(F.col(c) == 1, F.lit(False)) for c in policy.conversion_flags if c in df.columns]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def apply_privacy(df: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY, need_latlong: bool = True) -> DataFrame:
    """Drop never-shared fields, truncate zips, and NULL or hash location and identifiers when restricted."""
    missing = [c for c in POLICY_INPUTS if c not in df.columns]
    if missing:
        raise KeyError(f"privacy policy inputs missing: {missing}")
    restricted = F.coalesce(is_restricted(policy), F.lit(True))
    cols = set(df.columns)
    changes: dict[str, Column] = {}
    for zcol in ("zipcode", "full_zipcode"):
        if zcol in cols:
            expr = F.col(zcol)
            for country, n in reversed(list(policy.zip_prefix.items())):
                expr = F.when(F.col("country") == country, F.substring(zcol, 1, n)).otherwise(expr)
            changes[zcol] = expr
    if need_latlong:
        region = F.coalesce(F.col("region"), F.lit("")) if "region" in cols else F.lit("")
        no_geo = restricted | ((F.col("country") == "us") & region.isin(*policy.us_no_geo_regions))
        for c in ("device_geo_lat", "device_geo_long"):
            if c in cols:
                changes[c] = F.when(~no_geo, F.col(c))
    if "ip_address" in cols:
        hashed = F.col("ip_address_sha256") if "ip_address_sha256" in cols else F.lit(None).cast("string")
        changes["ip_address"] = (
            F.when(has_any_conversion(df, policy), hashed).when(restricted, F.lit(None)).otherwise(F.col("ip_address"))
        )
    for c in policy.masked_identifiers:
        if c in cols:
            changes[c] = F.when(~restricted, F.col(c))
    out = df.withColumns(changes)
    drop = [c for c in policy.never_shared if c in cols]
    if not need_latlong:
        drop += [c for c in ("device_geo_lat", "device_geo_long") if c in cols]
    return out.drop(*drop)


def truncate_to_hour(df: DataFrame, zone: str | Column, columns: tuple[str, ...] = ("request_time",)) -> DataFrame:
    """Coarsen UTC times to the full hour of an account's zone, for recipients who may not see exact times.

    The result is UTC again. `zone` is a column or its name; without a zone, hours are those of UTC.
    """
    zone = F.coalesce(F.col(zone) if isinstance(zone, str) else zone, F.lit("UTC"))
    utc = F.lit("UTC")
    hour = lambda c: F.date_trunc("hour", F.convert_timezone(utc, zone, F.col(c))).cast("timestamp_ntz")
    # minutes past the local hour are taken off the UTC time, so that a repeated hour stays the right one
    past = lambda c: F.unix_micros(F.convert_timezone(utc, zone, F.col(c)).cast("timestamp")) - F.unix_micros(
        hour(c).cast("timestamp"))
    return df.withColumns({c: F.timestamp_add("MICROSECOND", -past(c), F.col(c)) for c in columns if c in df.columns})


def restriction_summary(log: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows, restricted rows and conversion rows per account and UTC request day."""
    restricted = F.coalesce(is_restricted(policy), F.lit(True))
    agg = log.groupBy("advertiser_id", F.col("request_time").cast("date").alias("request_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(restricted).alias("restricted_rows"),
        F.count_if(has_any_conversion(log, policy)).alias("conversion_rows"),
    )
    return agg.withColumn("restricted_share", F.col("restricted_rows") / F.col("row_count"))
