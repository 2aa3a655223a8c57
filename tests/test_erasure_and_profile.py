"""What erasure leaves behind, and table profiles of odd tables."""

from pyspark.sql import functions as F

from adsentry.operators.erasure import PERSONAL_COLUMNS, cleared_log, matched_devices
from adsentry.operators.quality import table_profile
from adsentry.plans import identity
from adsentry.sources.tables import Tables


def test_erasure_keeps_the_log_billable_and_finds_nobody_twice(spark, sf01, scratch):
    receipts = identity.withdrawn_people_erasure(spark, sf01, scratch)
    cleared_rows = receipts.agg(F.sum("log_rows")).first()[0]
    assert cleared_rows > 0
    before, after = Tables(spark, sf01).auction_log, Tables(spark, scratch).auction_log
    totals = lambda log: log.agg(F.count(F.lit(1)), F.sum("cost"), F.sum("has_won")).first()
    assert totals(before) == totals(after)
    blank = F.lit(True)
    for c in PERSONAL_COLUMNS:
        blank = blank & F.col(c).isNull()
    assert after.filter(blank).count() - before.filter(blank).count() == cleared_rows
    kept = [c for c in before.columns if c not in PERSONAL_COLUMNS]
    assert before.select(*kept).exceptAll(after.select(*kept)).isEmpty()
    assert after.filter(~blank).exceptAll(before).isEmpty()
    assert identity.withdrawn_people_erasure(spark, scratch, f"{scratch}/again").isEmpty()


def test_erasure_by_pairs_of_devices(spark):
    """The log joins once, however its devices are missing, repeated or shared."""
    devices = [("a", "b"), ("a", "b"), ("a", None), (None, "a"), ("b", "a"), ("", "a"), (None, None), (None, "b"), ("c", "a")]
    log = spark.createDataFrame([(f"r{i}", *d, "ip") for i, d in enumerate(devices)],
                                "auction_id string, request_duid_sha256 string, most_associated_duid_sha256 string, ip_address string")
    persons = spark.createDataFrame([("a", "gone"), ("b", "stays")], "duid string, luid string")
    matched = matched_devices(log, persons, spark.createDataFrame([("gone",)], "luid string"))
    assert matched.agg(F.sum("log_rows")).first()[0] == 6
    cleared = cleared_log(log, matched.localCheckpoint())
    assert cleared._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    got = {r.auction_id: tuple(r)[1:] for r in cleared.collect()}
    assert got == {f"r{i}": (*d, "ip") if i in (4, 6, 7) else (None, None, None) for i, d in enumerate(devices)}


def test_profile_of_nested_values_copies_and_no_rows(spark):
    schema = "id string, part double, duids array<struct<id string>>"
    rows = [("a", 1.0, [(None,), ("x",)]), ("a", 1.0, [(None,), ("x",)]), ("b", float("nan"), [("x",), (None,)]), ("c ", None, None)]
    got = {r.column_name: tuple(r)[2:] for r in table_profile(spark.createDataFrame(rows, schema), "t").collect()}
    assert got == {"id": (4, 0, 3, True, True), "part": (4, 2, 1, False, False), "duids": (4, 1, 2, False, False)}
    assert [tuple(r)[2:] for r in table_profile(spark.createDataFrame([], schema), "t").collect()] == [(0, 0, 0, False, False)] * 3
    blank = table_profile(spark.createDataFrame([(" \t\n",), ("",), (None,), (" x",)], "v string"), "t").first()
    assert tuple(blank)[2:] == (4, 3, 1, False, False)
