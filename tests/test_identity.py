import hashlib

from frames import frame
from pyspark.sql import types as T

from adsentry.operators import identity as idn
from adsentry.sources.snapshots import latest_partition_path, read_crosswalk_file

DEVICE = T.StructType([T.StructField("id", T.StringType())])


def _graph(spark, rows, snapshot=(2026, 10, 1, 4)):
    y, m, d, h = snapshot
    return frame(spark, "identity_graph", [
        {"luid": luid, "duids": [{"id": x} for x in devices], "snapshot_year": y, "snapshot_month": m,
         "snapshot_day": d, "snapshot_hour": h} for luid, devices in rows
    ])


def test_newest_snapshot_compares_numbers(spark):
    old = _graph(spark, [("p_old", ["d"])], (2026, 9, 30, 22))
    new = _graph(spark, [("p_new", ["d"])], (2026, 10, 1, 4))
    got = idn.latest_snapshot(old.unionByName(new)).collect()
    assert [r.luid for r in got] == ["p_new"]


def test_snapshot_folders_compare_numbers(spark, scratch):
    df = spark.createDataFrame([("p",)], "luid string")
    for month in (9, 10):
        df.write.parquet(f"{scratch}/year=2026/month={month}/day=1/hour=0")
    assert latest_partition_path(spark, scratch).endswith("year=2026/month=10/day=1/hour=0")


def test_request_device_wins_and_picks_are_reproducible(spark):
    graph = _graph(spark, [("p1", [" d1 ", "", None]), ("p2", ["d2"]), ("p3", ["d2"]), ("p4", ["unseen"])])
    log = frame(spark, "auction_log", [
        {"auction_id": "both", "request_duid_sha256": "d1", "most_associated_duid_sha256": "d2"},
        {"auction_id": "assoc", "request_duid_sha256": "zz", "most_associated_duid_sha256": "d2"},
        {"auction_id": "none", "request_duid_sha256": None, "most_associated_duid_sha256": " "},
        {"auction_id": "padded", "request_duid_sha256": " d1 "},
    ])
    edges = idn.identity_edges(idn.latest_snapshot(graph), log)
    assert sorted(tuple(r) for r in edges.collect()) == [("d1", "p1"), ("d2", "p2"), ("d2", "p3")]
    stitched = {r.auction_id: (r.matched_luid, r.luid_match_source)
                for r in idn.stitch(log, idn.device_person(edges)).collect()}
    want = min(["p2", "p3"], key=lambda p: hashlib.md5(f"42|d2|{p}".encode()).hexdigest())
    assert stitched["both"] == ("p1", "request_duid_sha256")
    assert stitched["assoc"] == (want, "most_associated_duid_sha256")
    assert stitched["none"] == (None, None) and stitched["padded"] == (None, None)


def test_partner_key_pick(spark):
    stitched = spark.createDataFrame([("p1",), ("p2",), (None,)], "matched_luid string")
    pairs = idn.crosswalk_pairs(frame(spark, "partner_crosswalk", [
        {"luid": "p1", "partner_id": "k1"}, {"luid": "p1", "partner_id": "k2"}, {"luid": "p1", "partner_id": "k2"},
        {"luid": "p3", "partner_id": "k3"}, {"luid": None, "partner_id": "k4"}, {"luid": "p2", "partner_id": None},
    ]))
    got = [tuple(r) for r in idn.partner_key_pick(stitched, pairs).collect()]
    want = min(["k1", "k2"], key=lambda k: hashlib.md5(f"42|p1|{k}".encode()).hexdigest())
    assert got == [("p1", want, 2)]


def test_clusters_follow_chains(spark):
    graph = _graph(spark, [("c", ["d1"]), ("b", ["d1", "d2"]), ("a", ["d2"]), ("z", ["d3"]), ("lonely", [" "])])
    got = {r.luid: (r.cluster_id, r.cluster_people, r.cluster_devices) for r in idn.identity_clusters(graph).collect()}
    assert got["c"] == got["b"] == got["a"] == ("a", 3, 2)
    assert got["z"] == ("z", 1, 1) and got["lonely"] == ("lonely", 1, 0)


def test_long_chains_and_hubs(spark):
    chain = [(f"p{i:03d}", [f"d{i}", f"d{i + 1}"]) for i in range(60)]
    hub = [(f"q{i:03d}", ["hub", f"own{i}"]) for i in range(30)]
    graph = _graph(spark, chain + hub + [("solo", ["x", "x"])])
    got = {r.luid: (r.cluster_id, r.cluster_people, r.cluster_devices)
           for r in idn.identity_clusters(graph).collect()}
    assert {got[f"p{i:03d}"] for i in range(60)} == {("p000", 60, 61)}
    assert {got[f"q{i:03d}"] for i in range(30)} == {("q000", 30, 31)}
    assert got["solo"] == ("solo", 1, 1)


def test_crosswalk_file_round_trip(spark, scratch):
    import gzip
    import os

    from adsentry.sources.sinks import path_exists

    folder = scratch.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/keys.psv.gz", "wt") as fh:
        fh.write('luid|partner_id|match_tier\np1| k1 |gold\np2|""|\n')
    assert path_exists(spark, scratch)
    rows = sorted(tuple(r) for r in read_crosswalk_file(spark, scratch).collect())
    assert rows == [("p1", " k1 ", "gold"), ("p2", "", None)]


def test_crosswalk_columns_go_by_the_header(spark, scratch):
    rows = spark.createDataFrame([("gold", "k1", "p1", "x")], "match_tier string, partner_id string, luid string, more string")
    rows.coalesce(1).write.option("sep", "|").option("header", True).option("compression", "gzip").csv(scratch)
    assert [tuple(r) for r in read_crosswalk_file(spark, scratch).collect()] == [("p1", "k1", "gold")]


def test_snapshot_filter_reaches_the_scan(spark, sf01):
    from adsentry.operators.identity import snapshot_changes
    from adsentry.sources.tables import read_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = snapshot_changes(read_table(spark, sf01, "identity_snapshots"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(snapshot_day" in plan
