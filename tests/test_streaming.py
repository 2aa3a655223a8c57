"""Streams are stopped and resumed from their checkpoints; the sinks must equal the batch results."""

import glob
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from adsentry.sources.tables import read_table
from adsentry.streaming import jobs
from adsentry.streaming.jobs import StreamOptions

ONE_FILE = StreamOptions(max_files_per_trigger=1)


def _split(spark, src_dir, dest_dir, table, order, parts):
    """Writes the table as `parts` files in `order` (one append per part, so arrival order follows it)."""
    rows = sorted(read_table(spark, src_dir, table).collect(), key=lambda r: tuple(
        (r[c] is None, r[c]) for c in order))
    schema = read_table(spark, src_dir, table).schema
    size = -(-len(rows) // parts)
    for start in range(0, len(rows), size):
        chunk = spark.createDataFrame(rows[start:start + size], schema)
        chunk.coalesce(1).write.mode("append").parquet(f"{dest_dir}/{table}.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_log_totals_resume_without_double_counting(spark, sf01, scratch):
    from adsentry.operators import reconcile as rc

    src = f"{scratch}/in"
    _split(spark, sf01, src, "auction_log", ["auction_id"], 3)
    target, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.await_completion(jobs.start_log_totals(spark, src, target, ckpt, ONE_FILE))
    log = read_table(spark, sf01, "auction_log")
    log.limit(500).coalesce(1).write.mode("append").parquet(f"{src}/auction_log.parquet")
    jobs.await_completion(jobs.start_log_totals(spark, src, target, ckpt, ONE_FILE))
    jobs.await_completion(jobs.start_log_totals(spark, src, target, ckpt, ONE_FILE))
    both = read_table(spark, src, "auction_log")
    want = rc.log_totals(both).select(
        "log_date", "shard", "advertiser_id", F.col("log_cost").alias("cost"), F.col("log_imps").alias("imps"),
        F.col("log_clicks").alias("clicks"), F.col("log_conv").alias("conv"), F.col("log_ltconv").alias("ltconv"))
    assert _rows(jobs.read_log_totals(spark, target)) == _rows(want)


def test_masked_export_exactly_once(spark, sf01, scratch):
    from adsentry.operators.privacy import apply_privacy

    src = f"{scratch}/in"
    _split(spark, sf01, src, "auction_log", ["request_time"], 2)
    target, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.await_completion(jobs.start_masked_export(spark, src, target, ckpt, ONE_FILE))
    jobs.await_completion(jobs.start_masked_export(spark, src, target, ckpt, ONE_FILE))
    want = apply_privacy(read_table(spark, src, "auction_log"))
    got = jobs.read_masked_export(spark, target, want.columns)
    assert _rows(got) == _rows(want)


def test_campaign_day_counts_match_batch(spark, sf01, scratch):
    src = f"{scratch}/in"
    _split(spark, sf01, src, "marketing_events", ["loaded_at", "event_id"], 3)
    target, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.await_completion(jobs.start_campaign_day_counts(spark, src, target, ckpt, ONE_FILE))
    got = jobs.read_campaign_day_counts(spark, target)
    from sql_check import compare
    from adsentry.plans.streaming_sql import STREAMING_CAMPAIGN_DAY_COUNTS

    compare(got, src.removeprefix("file:"), STREAMING_CAMPAIGN_DAY_COUNTS)


def test_continuous_trigger_can_be_stopped_and_resumed(spark, sf01, scratch):
    src = f"{scratch}/in"
    _split(spark, sf01, src, "auction_log", ["auction_id"], 2)
    target, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    query = jobs.start_log_totals(spark, src, target, ckpt, StreamOptions(processing_time="1 second"))
    query.processAllAvailable()
    query.stop()
    jobs.await_completion(jobs.start_log_totals(spark, src, target, ckpt, ONE_FILE))
    got = jobs.read_log_totals(spark, target)
    assert got.agg(F.sum("imps")).first()[0] == read_table(spark, src, "auction_log").agg(F.sum("has_won")).first()[0]


def test_campaign_day_counts_with_files_out_of_arrival_order(spark, sf01, scratch):
    from sql_check import compare

    from adsentry.plans.streaming_sql import STREAMING_CAMPAIGN_DAY_COUNTS

    src = f"{scratch}/in"
    # Newest arrivals first, then the oldest, with a repeated slice delivered again at the end.
    _split(spark, sf01, src, "marketing_events", ["loaded_at", "event_id"], 3)
    files = sorted(glob.glob(src.removeprefix("file:") + "/marketing_events.parquet/*.parquet"))
    for offset, path in enumerate(reversed(files)):
        os.utime(path, (time.time() + offset, time.time() + offset))
    read_table(spark, sf01, "marketing_events").limit(300).coalesce(1).write.mode("append").parquet(
        f"{src}/marketing_events.parquet")
    target, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.await_completion(jobs.start_campaign_day_counts(spark, src, target, ckpt, ONE_FILE))
    jobs.await_completion(jobs.start_campaign_day_counts(spark, src, target, ckpt, ONE_FILE))
    compare(jobs.read_campaign_day_counts(spark, target), src.removeprefix("file:"), STREAMING_CAMPAIGN_DAY_COUNTS)


def test_replayed_batch_ignores_merges_that_hold_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 1)
    ids = spark.createDataFrame([("a", 1), ("b", 1)], "id string, day int")
    for _ in range(2):  # the second time as after a stop between the merge and the commit
        new = jobs._unseen(spark, ids, f"{scratch}/seen", 0, "id", "day")
        assert new.count() == 2
        jobs._write_batch(new, f"{scratch}/seen", 0, ["day"])
        jobs._merge_batches(spark, ids, f"{scratch}/seen", 0, ["day"])
    assert jobs._unseen(spark, ids, f"{scratch}/seen", 1, "id", "day").count() == 0
