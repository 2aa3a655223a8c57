"""Jobs whose output has no fixed SQL statement, checked against independent computations."""

from pyspark.sql import functions as F

from adsentry.plans import reach


def test_exact_frequency_agrees_with_the_histogram(spark, sf01, scratch):
    exact = reach.frequency_exact(spark, sf01, output=f"{scratch}/uf")
    hist = {(r.cg_id, r.imps): r.users for r in reach.frequency_histogram(spark, sf01).collect()}
    counts = [c for c in exact.columns if c.endswith("x")]
    assert counts == sorted(counts, key=lambda c: int(c[:-1]))
    for row in exact.collect():
        for c in counts:
            assert row[c] == hist.get((row.cg_id, int(c[:-1])), 0)
        assert sum(row[c] for c in counts) == row.reach


def test_hourly_events_of_restricted_rows(spark):
    import datetime as dt

    from frames import frame

    from adsentry.operators.export import hourly_events

    rows = [{"auction_id": a, "advertiser_id": n, "country": c, "request_time": dt.datetime(2026, 9, 5, 12, 20, 5), "ip_address": "1.2.3.4",
             "ip_address_sha256": "hash", "has_conv": conv} for a, n, c, conv in
            (("shared", 1, "us", 0), ("restricted", 1, "zz", 0), ("converted", 2, "zz", 1), ("no zone", 3, "us", 0))]
    log = frame(spark, "auction_log", rows).withColumn("click_req_ip", F.col("ip_address"))
    zones = spark.createDataFrame([(1, "Asia/Kolkata"), (2, "America/New_York")], "account_id long, zone_id string")
    got = {r.auction_id: (r.request_time.strftime("%H:%M:%S"), r.ip_address, r.click_req_ip) for r in hourly_events(log, zones).collect()}
    assert got == {"shared": ("17:00:00", "1.2.3.4", "1.2.3.4"), "restricted": ("17:00:00", None, None),
                   "converted": ("08:00:00", "hash", None), "no zone": ("12:00:00", "1.2.3.4", "1.2.3.4")}
