"""Campaign influence (multi-touch attribution) jobs over CRM deals and touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adsentry.operators import attribution as att
from adsentry.sources.tables import Tables

# Open deals are credited as of this instant.
AS_OF = dt.datetime(2026, 10, 1)


def campaign_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of each deal's amount to its eligible touches under four models."""
    t = Tables(spark, data_dir)
    return att.campaign_influence(t.crm_opportunities, t.crm_touchpoints, AS_OF)


def touchpoint_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoint rows with a data-quality issue."""
    t = Tables(spark, data_dir)
    return att.touchpoint_quality(t.crm_opportunities, t.crm_touchpoints)


def influence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed pipeline by campaign type and channel."""
    return att.influence_summary(campaign_influence(spark, data_dir))


def quality_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoint quality issues by type."""
    return att.quality_issue_counts(touchpoint_quality(spark, data_dir))


def top_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight groups with the most position-weighted pipeline."""
    return att.top_influence(influence_summary(spark, data_dir))


def influence_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed pipeline per CRM campaign."""
    return att.influence_summary(campaign_influence(spark, data_dir), ["campaign_id"])
