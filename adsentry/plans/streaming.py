"""Streaming jobs run to completion over the tables as they stand, returning what their sinks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsentry.operators import identity as idn
from adsentry.operators.privacy import apply_privacy
from adsentry.session import run_dir
from adsentry.sources.sinks import write_table
from adsentry.sources.tables import Tables
from adsentry.streaming import jobs
from adsentry.streaming.jobs import StreamOptions


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def streaming_log_totals(spark: SparkSession, data_dir: str, options: StreamOptions = StreamOptions()) -> DataFrame:
    """Per-day, per-shard, per-account log totals maintained as log rows arrive."""
    target, checkpoint = _folders(spark, "streaming_log_totals")
    jobs.await_completion(jobs.start_log_totals(spark, data_dir, target, checkpoint, options))
    return jobs.read_log_totals(spark, target)


def streaming_masked_export(spark: SparkSession, data_dir: str, options: StreamOptions = StreamOptions()
                            ) -> DataFrame:
    """Privacy-masked log rows delivered continuously to a folder partitioned by log_date."""
    target, checkpoint = _folders(spark, "streaming_masked_export")
    jobs.await_completion(jobs.start_masked_export(spark, data_dir, target, checkpoint, options))
    columns = apply_privacy(Tables(spark, data_dir).auction_log, need_latlong=True).columns
    return jobs.read_masked_export(spark, target, columns)


def streaming_stitched_log(spark: SparkSession, data_dir: str, options: StreamOptions = StreamOptions()
                           ) -> DataFrame:
    """Log rows stitched to persons as they arrive, against the newest graph snapshot."""
    target, checkpoint = _folders(spark, "streaming_stitched_log")
    t = Tables(spark, data_dir)
    # A device's person depends only on the graph, so the picks of every device in the newest snapshot
    # are stored once and every micro-batch joins the stored table instead of re-deriving it.
    edges = idn.graph_edges(idn.latest_snapshot(t.identity_graph)).distinct()
    persons = write_table(idn.device_person(edges), f"{target}_persons")
    jobs.await_completion(jobs.start_stitched_log(spark, data_dir, target, checkpoint, persons, options))
    return spark.read.parquet(target)


def streaming_conversion_dedupe(spark: SparkSession, data_dir: str, options: StreamOptions = StreamOptions()
                                ) -> DataFrame:
    """Deduplicated single-count conversions maintained as staged events arrive."""
    target, checkpoint = _folders(spark, "streaming_conversion_dedupe")
    jobs.await_completion(jobs.start_conversion_dedupe(spark, data_dir, target, checkpoint, options))
    return jobs.read_conversion_dedupe(spark, target)


def streaming_campaign_day_counts(spark: SparkSession, data_dir: str, options: StreamOptions = StreamOptions()
                                  ) -> DataFrame:
    """Campaign-day delivery counts from staged events, leaving out events over two days late."""
    target, checkpoint = _folders(spark, "streaming_campaign_day_counts")
    jobs.await_completion(jobs.start_campaign_day_counts(spark, data_dir, target, checkpoint, options))
    return jobs.read_campaign_day_counts(spark, target)


def streaming_audience_saturation(spark: SparkSession, data_dir: str, options: StreamOptions = StreamOptions()
                                  ) -> DataFrame:
    """Reach and frequency levels of each line item, kept current as log rows arrive."""
    target, checkpoint = _folders(spark, "streaming_audience_saturation")
    jobs.await_completion(jobs.start_audience_saturation(spark, data_dir, target, checkpoint, options))
    return jobs.read_audience_saturation(spark, target)
