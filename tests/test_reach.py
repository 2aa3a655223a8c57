import datetime as dt

from frames import frame
from pyspark.sql import functions as F

from adsentry.operators import reach as rf


def _rows(spark, users_imps):
    rows = []
    for user, n in users_imps:
        for i in range(n):
            rows.append({"line_item_id": 7, "uniq_imp_id": user, "has_won": 1,
                         "request_time": dt.datetime(2026, 9, 1 + i)})
    rows.append({"line_item_id": 7, "uniq_imp_id": None, "has_won": 1, "request_time": dt.datetime(2026, 9, 1)})
    rows.append({"line_item_id": 7, "uniq_imp_id": "u9", "has_won": 0, "request_time": dt.datetime(2026, 9, 1)})
    return frame(spark, "auction_log", rows)


def test_cumulative_and_exact_buckets(spark):
    won = rf.won_rows(_rows(spark, [("u1", 1), ("u2", 2), ("u5", 5)]))
    uf = rf.user_frequency(won)
    cum = rf.frequency_cumulative(uf).collect()[0]
    assert (cum.reach, cum.impressions) == (3, 8)
    assert (cum.freq_1_plus, cum.freq_2_plus, cum.freq_3_plus, cum.freq_6_plus) == (3, 2, 1, 0)
    exact = rf.frequency_exact(uf, rf.observed_counts(uf)).collect()[0].asDict()
    assert {k: v for k, v in exact.items() if k.endswith("x")} == {"1x": 1, "2x": 1, "5x": 1}
    assert sum(v for k, v in exact.items() if k.endswith("x")) == exact["reach"]
    plain = rf.reach_frequency(won).collect()[0]
    assert (plain.reach, plain.impressions) == (3, 9)
    assert abs(plain.frequency - 9 / 3) < 1e-12


def test_buckets_never_rise(spark):
    won = rf.won_rows(_rows(spark, [(f"u{i}", i % 7 + 1) for i in range(40)]))
    row = rf.frequency_cumulative(rf.user_frequency(won)).collect()[0]
    buckets = [row[f"freq_{k}_plus"] for k in range(1, 51)]
    assert buckets == sorted(buckets, reverse=True) and buckets[0] == row.reach


def test_trailing_window_excludes_latest_day(spark):
    rows = [{"line_item_id": 1, "uniq_imp_id": f"u{d}", "has_won": 1, "local_date": dt.date(2026, 1, d)}
            for d in range(1, 9)]
    df = spark.createDataFrame(rows)
    days = sorted(r.local_date.day for r in rf.trailing_window(df, 7).collect())
    assert days == [1, 2, 3, 4, 5, 6, 7]


def test_windows_overlap_without_adding_reach(spark):
    windows = [("a", dt.date(2026, 1, 1), dt.date(2026, 1, 3)), ("b", dt.date(2026, 1, 4), dt.date(2026, 1, 6)),
               ("all", dt.date(2026, 1, 1), dt.date(2026, 1, 6))]
    rows = [{"line_item_id": 1, "uniq_imp_id": "u", "has_won": 1, "local_date": dt.date(2026, 1, d)}
            for d in (1, 5)]
    uf = rf.windowed_user_frequency(spark.createDataFrame(rows), windows)
    got = {r.window: (r.reach, r.impressions) for r in rf.frequency_cumulative(uf, ["window", "cg_id"]).collect()}
    assert got == {"a": (1, 1), "b": (1, 1), "all": (1, 2)}


def test_daily_cumulative_reach_laws(spark):
    rows = [{"line_item_id": 1, "uniq_imp_id": u, "has_won": 1, "local_date": dt.date(2026, 1, d)}
            for u, d in [("a", 1), ("b", 1), ("a", 2), ("c", 3), (None, 3), ("b", 3)]]
    out = sorted(rf.daily_cumulative_reach(spark.createDataFrame(rows)).collect(), key=lambda r: r.local_date)
    assert [r.cumulative_reach for r in out] == [2, 2, 3]
    assert [r.new_users for r in out] == [2, 0, 1]
    assert [r.cumulative_impressions for r in out] == [2, 3, 6]


def test_approximate_reach_within_bound(spark, sf01):
    from adsentry.plans import reach

    approx = reach.approx_reach_by_line_item(spark, sf01)
    exact = reach.reach_frequency(spark, sf01).select(F.col("cg_id").alias("line_item_id"), "reach")
    for r in approx.join(exact, "line_item_id").collect():
        assert abs(r.approx_reach - r.reach) <= 0.05 * r.reach
    cum = reach.approx_daily_cumulative_reach(spark, sf01).join(
        reach.daily_cumulative_reach(spark, sf01), ["line_item_id", "local_date", "cumulative_impressions"])
    rows = cum.collect()
    assert rows and all(abs(r.approx_cumulative_reach - r.cumulative_reach) <= 0.05 * r.cumulative_reach
                        for r in rows)


def test_approximate_quantiles_within_rank_error(spark, sf01):
    import math

    from adsentry.plans import reach

    uf = reach.user_frequency(spark, sf01)
    lists = {r.cg_id: sorted(r.v) for r in uf.groupBy("cg_id").agg(F.collect_list("imps").alias("v")).collect()}
    for r in reach.approx_frequency_quantiles(spark, sf01).collect():
        values = lists[r.cg_id]
        n = len(values)
        assert r.users == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.cg_id, q)


def test_report_csv_has_bom_and_report_order(spark, sf01, scratch):
    import glob

    from adsentry.plans import reach

    report = reach.reach_frequency_report(spark, sf01, output=scratch)
    files = glob.glob(scratch.removeprefix("file:") + "/csv/part-*.csv")
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfcg_id,")
    import csv
    import io

    rows = list(csv.DictReader(io.StringIO(raw.decode("utf-8-sig"))))
    order = [w[0] for w in reach.REPORT_WINDOWS]
    keys = [(order.index(r["window"]), -float(r["avg_imp_per_user"]), int(r["cg_id"])) for r in rows
            if r["window"] in order]
    assert len(keys) == report.count() and keys == sorted(keys)
