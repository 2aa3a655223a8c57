"""Jobs that run again: empty first batches, corrected days, and second deliveries to the same place."""

import datetime as dt

from pyspark.sql import functions as F

from adsentry.operators.identity import graph_edges, log_devices
from adsentry.operators.privacy import apply_privacy, truncate_to_hour
from adsentry.plans import identity
from adsentry.sources.incremental import DAY_COLUMN, delivered_rows, run_daily_load
from adsentry.sources.sinks import write_single_psv_gzip, write_table
from adsentry.sources.tables import SCHEMAS, daily_log_scan
from adsentry.streaming.jobs import _write_batch, read_campaign_day_counts


def test_repull_clears_days_left_empty_and_first_window_may_be_empty(spark, scratch):
    state = {"rows": []}
    make = lambda first, last: spark.createDataFrame(
        [r for r in state["rows"] if first <= r[1] <= last], "auction_id string, day date")
    day_of_row = lambda df: df.withColumn(DAY_COLUMN, F.col("day"))
    day = lambda n: dt.date(2026, 9, n)
    load = lambda run, repull=False: run_daily_load(spark, scratch, make, day_of_row, day(1), day(run), repull)
    held = lambda: sorted(r[0] for r in delivered_rows(spark, scratch, make(day(1), day(1))).collect())
    load(2)
    assert held() == []
    state["rows"] = [("a", day(2)), ("b", day(3))]
    load(4)
    assert held() == ["a", "b"]
    state["rows"] = [("c", day(3))]
    load(4, True)
    assert held() == ["c"]


def test_late_and_early_log_rows_are_scanned(spark, scratch):
    at = dt.datetime(2026, 9, 5, 12)
    rows = spark.createDataFrame([(str(lag), at, (at + dt.timedelta(days=lag)).date()) for lag in (-1, 0, 4, 9)],
                                 "auction_id string, request_time timestamp_ntz, log_date date")
    rows.write.parquet(f"{scratch}/auction_log.parquet")
    found = daily_log_scan(spark, scratch, dt.datetime(2026, 9, 5), dt.datetime(2026, 9, 6))
    assert sorted(r[0] for r in found.select("auction_id").collect()) == ["-1", "0", "4", "9"]


def test_identity_export_twice(spark, sf01, scratch):
    assert identity.identity_export(spark, sf01, scratch).count() == identity.identity_export(spark, sf01, scratch).count()


def test_partner_file_keeps_line_breaks(spark, scratch):
    rows = [("two\nlines", 1), ("a|b", 2), (None, 3)]
    target = write_single_psv_gzip(spark.createDataFrame(rows, "name string, n int").coalesce(1), scratch, "day.psv.gz")
    back = spark.read.option("sep", "|").option("header", True).option("multiLine", True).schema("name string, n int").csv(target)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_partner_file_moves_no_rows(spark, scratch):
    table = write_table(spark.range(1000, numPartitions=4), f"{scratch}/table")
    context = spark.sparkContext
    context.setJobGroup(scratch, "one file")
    try:
        write_single_psv_gzip(table, f"{scratch}/file", "day.psv.gz")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = context.statusTracker().getJobIdsForGroup(scratch)
    assert len(jobs) == 1 and len(context.statusTracker().getJobInfo(jobs[0]).stageIds) == 1


def test_fill_rates_read_the_log_once_after_the_device_table(spark, sf01):
    leaves = identity.identity_fill_rates(spark, sf01)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert sum("auction_id#" in leaves.apply(i).toString() for i in range(leaves.size())) == 1


def test_counts_after_an_empty_first_batch(spark, scratch):
    empty = spark.createDataFrame([], "campaign_id string, event_date date, impressions long, clicks long, "
                                      "conversions long, cost_micros double, late_events long")
    _write_batch(empty, f"{scratch}/partials", 0)
    assert read_campaign_day_counts(spark, scratch).count() == 0


def test_device_ids_of_white_space_are_no_ids(spark):
    log = spark.createDataFrame([("\t", "a"), ("\n", " ")], "request_duid_sha256 string, most_associated_duid_sha256 string")
    assert [r[0] for r in log_devices(log).collect()] == ["a"]
    graph = spark.createDataFrame([("p", [("\ta\n",), ("\t",)])], "luid string, duids array<struct<id string>>")
    assert [tuple(r) for r in graph_edges(graph).collect()] == [("a", "p")]


def test_raw_addresses_are_masked_and_hours_coarsened(spark):
    columns = ["click_req_ip", "cookie_req_ip", "win_notice_ip"]
    log = spark.createDataFrame([("zz", 1, 0, "1.2.3.4")], "country string, network_id long, device_dnt int, ip string")
    log = log.withColumns({c: F.col("ip") for c in columns} | {f: F.lit(0) for f in (
        x for x in SCHEMAS["auction_log"].names if x.startswith("has_") or x.endswith("_deduped"))})
    assert apply_privacy(log).select(*columns).first() == (None, None, None)
    times = spark.createDataFrame([(dt.datetime(2026, 9, 5, 12, 20, 5), z) for z in ("Asia/Kolkata", "America/New_York", None)],
                                  "request_time timestamp_ntz, zone string")
    got = [r[0].strftime("%H:%M:%S") for r in truncate_to_hour(times, "zone").collect()]
    assert got == ["11:30:00", "12:00:00", "12:00:00"]
