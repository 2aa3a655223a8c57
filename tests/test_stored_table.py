"""Tables whose days or whole content are replaced, and the jobs that keep them."""

import datetime as dt

from frames import frame
from pyspark.sql import functions as F

from adsentry.plans import reconcile
from adsentry.sources.stored_table import StoredTable


def _day(n: int) -> dt.date:
    return dt.date(2026, 9, n)


def _rows(spark, *rows):
    return spark.createDataFrame([(name, _day(n) if n else None) for name, n in rows], "name string, day date")


def _held(table):
    return sorted(r.name for r in table.rows().collect())


def test_days_are_replaced_also_by_nothing(spark, scratch):
    table = StoredTable(spark, scratch, "day")
    assert not table.exists()
    table.replace_days(_rows(spark, ("a", 1), ("b", 2), ("c", 3)), _day(1), _day(3))
    table.replace_days(_rows(spark, ("B", 2)), _day(2), _day(2))
    assert _held(table) == ["B", "a", "c"]
    table.replace_days(_rows(spark, ("B", 2)), _day(2), _day(3))
    assert _held(table) == ["B", "a"]
    table.append(_rows(spark, ("late", 2), ("undated", None)))
    assert _held(table) == ["B", "a", "late", "undated"]
    table.replace(_rows(spark))
    assert _held(table) == []
    table.append(_rows(spark, ("d", 2)))
    assert _held(table) == ["d"]


def test_unrecorded_load_is_not_read(spark, scratch):
    table = StoredTable(spark, scratch, "day")
    table.append(_rows(spark, ("a", 1)))
    _rows(spark, ("died", 1)).write.parquet(f"{scratch}/_load=0123")
    assert _held(table) == ["a"]


def test_samples_and_overwrites_replace_the_content(spark, scratch):
    table = StoredTable(spark, scratch)
    table.deliver(_rows(spark, ("sample", 1)), is_sample=True)
    table.deliver(_rows(spark, ("sample 2", 1)), is_sample=True)
    assert _held(table) == ["sample 2"]
    table.deliver(_rows(spark, ("a", 1)))
    table.deliver(_rows(spark, ("b", 1)).withColumn("more", F.lit(1)))
    assert _held(table) == ["a", "b"] and table.rows().columns == ["name", "day", "more"]
    table.deliver(_rows(spark, ("c", 1)), overwrite=True)
    table.deliver(_rows(spark, ("d", 1)))
    assert _held(table) == ["c", "d"]


def _log(auction: str, loaded: int, requested: int, won: int = 1):
    return {"auction_id": auction, "log_date": _day(loaded), "request_time": dt.datetime(2026, 9, requested, 12), "shard": 0,
            "advertiser_id": 1, "has_won": won, "has_click": 0, "has_conv": 0, "has_ltconv": 0, "cost": 500_000}


def _write(spark, folder, log, stats=()):
    frame(spark, "auction_log", log).write.parquet(f"{folder}/auction_log.parquet")
    frame(spark, "reporting_stats", list(stats)).write.parquet(f"{folder}/reporting_stats.parquet")
    return folder


def test_restatement_moves_late_rows_and_empties_their_day(spark, scratch):
    log = [_log("a", 2, 2), _log("a", 2, 2), _log("b", 2, 1), _log("c", 4, 3)]
    stats = [{"user_id": 1, "cached_hour": dt.datetime(2026, 9, 2, h), "imp": 2, "cost": 1_000_000} for h in (1, 5)]
    data, output = _write(spark, f"{scratch}/data", log, stats), f"{scratch}/table"
    for _ in range(2):  # a rerun leaves one copy
        got = sorted(tuple(r) for r in reconcile.late_data_restatement(spark, data, output).collect())
        assert got == [(_day(1), 1, 0, 0.0, 1, 0.5, None, None, None, None), (_day(2), 1, 3, 1.5, 1, 0.5, 4, 2.0, 3, 1.5),
                       (_day(3), 1, 0, 0.0, 1, 0.5, None, None, None, None)]
        held = StoredTable(spark, output, "day").rows()
        assert sorted((r.day, r.imps) for r in held.collect()) == [(_day(1), 1), (_day(2), 1), (_day(3), 1)]


def test_restatement_of_an_empty_log(spark, scratch):
    assert reconcile.late_data_restatement(spark, _write(spark, scratch, [])).count() == 0


def test_audit_of_one_day_replaces_it_even_by_nothing(spark, scratch):
    output = f"{scratch}/audit"
    both = _write(spark, f"{scratch}/both", [_log("a", 1, 1), _log("b", 2, 2)])
    assert reconcile.reconciliation_audit(spark, both, output).count() == 2
    first_only = _write(spark, f"{scratch}/first", [_log("a", 1, 1)])
    left = reconcile.reconciliation_audit(spark, first_only, output, (_day(2), _day(2)))
    assert [r.log_date for r in left.collect()] == [_day(1)]
