"""Frequency-cap audits and snapshot changes on small rows with known results."""

import datetime as dt

import pytest
from frames import frame

from adsentry.operators.identity import snapshot_changes
from adsentry.operators.reach import frequency_cap_breaches
from adsentry.plans import identity, reach


def test_caps_hold_until_the_next_setting(spark):
    day = lambda n: dt.date(2026, 9, n)
    seen = [(1, day(1), "u", 3), (1, day(1), "v", 1), (1, day(5), "u", 3), (1, day(9), "u", 3), (2, day(1), "u", 9), (1, day(1), None, 4)]
    rows = [(f"{i}-{k}", item, d, user, 1) for i, (item, d, user, n) in enumerate(seen) for k in range(n)]
    won = spark.createDataFrame(rows + rows[:2], "auction_id string, line_item_id long, local_date date, uniq_imp_id string, has_won int")
    settings = [(1, 2, day(1)), (1, 2, day(1)), (1, 7, day(1)), (1, None, day(1)), (1, 5, day(4)), (1, None, day(8)), (2, 1, None)]
    caps = frame(spark, "frequency_caps", [dict(zip(("line_item_id", "max_impressions", "valid_from"), s)) for s in settings])
    got = sorted(map(tuple, frequency_cap_breaches(won, caps).collect()))
    assert got == [(1, day(1), 2, 2, 4, 1, 1), (1, day(5), 5, 1, 3, 0, 0)]


def test_moves_between_the_two_newest_snapshots(spark):
    def row(month, luid, *devices):
        return {"luid": luid, "duids": [(d,) for d in devices], "snapshot_year": 2026, "snapshot_month": month,
                "snapshot_day": 1, "snapshot_hour": 0}

    rows = [row(8, "old", "x"), row(9, "a", "d1", "d2"), row(9, "b", "d3"), row(9, "gone"),
            row(10, "a", " d2\n", "d2", None, " "), row(10, "b", "d3", "d1"), row(10, "c", "d1", "d3"), row(10, None, "d2")]
    changes = snapshot_changes(frame(spark, "identity_snapshots", rows))
    assert sorted(map(tuple, changes.collect())) == [
        ("device_moved", "d1", ["a"], ["b", "c"]), ("person_added", "c", None, None), ("person_removed", "gone", None, None)]
    first = snapshot_changes(frame(spark, "identity_snapshots", rows[:1])).collect()
    assert [tuple(r)[:2] for r in first] == [("person_added", "old")]
    assert snapshot_changes(frame(spark, "identity_snapshots", [])).count() == 0


@pytest.mark.parametrize("job", [reach.frequency_cap_breaches, identity.identity_snapshot_changes])
def test_jobs_have_unique_keys(spark, sf01, job):
    found = job(spark, sf01)
    keys = found.select(*found.columns[:2])
    assert found.count() == keys.distinct().count() > 0
