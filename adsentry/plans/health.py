"""Reporting health monitor: table checks over accounts, deals, revenue, events and log volume."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.operators import quality as q
from adsentry.session import run_dir
from adsentry.sources.sinks import write_table
from adsentry.sources.tables import SCHEMAS, Tables, table_path

AS_OF = dt.date(2026, 10, 1)
MAX_AGE_DAYS = 2
DROP_THRESHOLD = 0.20
VALID_STAGES = ["Prospecting", "Discovery", "Evaluation", "Negotiation", "Closed Won", "Closed Lost"]
VALID_EVENT_TYPES = ["impression", "click", "conversion", "viewable", "engagement"]
EVENT_REQUIRED_FIELDS = ["event_id", "anonymous_user_id", "event_type", "event_at", "campaign_id", "session_id"]
ACCOUNT_REQUIRED_FIELDS = ["account_id", "account_name", "segment", "updated_at"]
DEAL_REQUIRED_FIELDS = ["opportunity_id", "account_id", "stage_name", "amount", "updated_at"]
EVENT_TEXT_FIELDS = ["anonymous_user_id", "campaign_id", "country", "region", "city"]


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required fields of the staged marketing events exist and are filled."""
    return q.check_required_fields(Tables(spark, data_dir).marketing_events, "marketing_events",
                                   EVENT_REQUIRED_FIELDS)


def check_duplicate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The auction id identifies log rows."""
    return q.check_duplicate_key(Tables(spark, data_dir).auction_log, "auction_log", "auction_id")


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest record of each monitored table is at most two days old."""
    t = Tables(spark, data_dir)
    return q.union_checks([
        q.check_freshness(t.accounts, "accounts", "updated_at", MAX_AGE_DAYS, AS_OF),
        q.check_freshness(t.crm_opportunities, "crm_opportunities", "updated_at", MAX_AGE_DAYS, AS_OF),
        q.check_freshness(t.marketing_events, "marketing_events", "loaded_at", MAX_AGE_DAYS, AS_OF),
    ])


def check_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal stages and event types hold only allowed values."""
    t = Tables(spark, data_dir)
    return q.union_checks([
        q.check_valid_values(t.crm_opportunities, "crm_opportunities", "stage_name", VALID_STAGES),
        q.check_valid_values(t.marketing_events, "marketing_events", "event_type", VALID_EVENT_TYPES),
    ])


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or blank values in text columns of the staged events."""
    return q.check_missing_values(Tables(spark, data_dir).marketing_events, "marketing_events", EVENT_TEXT_FIELDS)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches without deals and log rows without campaigns."""
    t = Tables(spark, data_dir)
    return q.union_checks([
        q.check_referential_integrity(t.crm_touchpoints, t.crm_opportunities, "crm_touchpoints",
                                      "opportunity_id", "opportunity_id"),
        q.check_referential_integrity(t.auction_log, t.ad_campaigns, "auction_log", "campaign_id", "campaign_id"),
    ])


def _log_history(t: Tables) -> DataFrame:
    return q.daily_row_counts(t.auction_log, F.col("log_date"))


def check_row_count_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sudden fall in daily row counts of the log and of the event stage."""
    t = Tables(spark, data_dir)
    events = q.daily_row_counts(t.marketing_events, F.col("loaded_at").cast("date"))
    return q.union_checks([
        q.check_row_count_drop(_log_history(t), "auction_log", DROP_THRESHOLD),
        q.check_row_count_drop(events, "marketing_events", DROP_THRESHOLD),
    ])


def check_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal's reported amount agrees with the finance system within 1."""
    t = Tables(spark, data_dir)
    return q.check_revenue_reconciliation(t.crm_opportunities, t.revenue_source)


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal rows whose reported and finance amounts differ by more than 1."""
    t = Tables(spark, data_dir)
    return q.revenue_mismatches(t.crm_opportunities, t.revenue_source)


def _health_checks(t: Tables) -> DataFrame:
    return q.union_checks([
        q.check_required_fields(t.accounts, "accounts", ACCOUNT_REQUIRED_FIELDS),
        q.check_required_fields(t.crm_opportunities, "crm_opportunities", DEAL_REQUIRED_FIELDS),
        q.check_duplicate_key(t.accounts, "accounts", "account_id"),
        q.check_duplicate_key(t.crm_opportunities, "crm_opportunities", "opportunity_id"),
        q.check_freshness(t.accounts, "accounts", "updated_at", MAX_AGE_DAYS, AS_OF),
        q.check_freshness(t.crm_opportunities, "crm_opportunities", "updated_at", MAX_AGE_DAYS, AS_OF),
        q.check_valid_values(t.crm_opportunities, "crm_opportunities", "stage_name", VALID_STAGES),
        q.check_revenue_reconciliation(t.crm_opportunities, t.revenue_source),
        q.check_row_count_drop(_log_history(t), "auction_log", DROP_THRESHOLD),
    ])


def health_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The monitor's sixteen checks combined into one stored result table."""
    output = output or f"{run_dir(spark, 'health_report')}/table"
    return write_table(_health_checks(Tables(spark, data_dir)), output)


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of monitor checks that pass."""
    return q.health_score(_health_checks(Tables(spark, data_dir)))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A line for every column of every table: missing and distinct values, and whether it could be required or a key."""
    profiles = [q.table_profile(spark.read.parquet(table_path(data_dir, name)), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)
