import datetime as dt

from frames import frame

from adsentry.operators import quality as q
from adsentry.operators import reconcile as rc

DAY = dt.date(2026, 9, 1)


def _log(account, n_imps, cost=0, conv=0):
    return [{"log_date": DAY, "shard": 0, "advertiser_id": account, "cost": cost, "has_won": 1, "has_click": 0,
             "has_conv": conv, "has_ltconv": 0} for _ in range(n_imps)]


def _stats(account, imp, conv=0, skan=None):
    return {"user_id": account, "cached_hour": dt.datetime(2026, 9, 1, 3), "cost": 0, "imp": imp, "click": 0,
            "conv": conv, "ltc": 0, "skan_conv": skan}


def test_variances_and_flags(spark):
    log = frame(spark, "auction_log", _log(1, 1000) + _log(2, 1000) + _log(3, 3, conv=1) + _log(4, 1))
    stats = frame(spark, "reporting_stats", [_stats(1, 1005), _stats(2, 1006), _stats(3, 3, conv=3, skan=5)])
    audit = {r.advertiser_id: r for r in rc.reconciliation_audit(log, stats).collect()}
    assert (audit[1].imps_pct, audit[1].flagged) == (0.5, False)
    assert (audit[2].imps_pct, audit[2].flagged) == (0.6, True)
    assert audit[3].stats_conv == 0
    assert audit[4].stats_missing is True and audit[4].flagged is False and audit[4].imps_diff is None


def test_zero_log_values(spark):
    log = frame(spark, "auction_log", _log(1, 2) + _log(2, 2))
    stats = frame(spark, "reporting_stats", [{**_stats(1, 2), "click": 0}, {**_stats(2, 2), "click": 1}])
    audit = {r.advertiser_id: r for r in rc.reconciliation_audit(log, stats).collect()}
    assert audit[1].clicks_pct is None and audit[1].flagged is False
    assert audit[2].clicks_pct is None and audit[2].flagged is True


def test_audit_table_rerun_keeps_one_copy(spark, scratch):
    from adsentry.sources.sinks import replace_partitions

    log = frame(spark, "auction_log", _log(1, 3))
    stats = frame(spark, "reporting_stats", [_stats(1, 3)])
    audit = rc.reconciliation_audit(log, stats)
    replace_partitions(audit, scratch, ["log_date"], cluster=True)
    again = replace_partitions(audit, scratch, ["log_date"], cluster=True)
    assert again.count() == 1


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def test_duplicate_key_counts_every_row_and_nulls(spark):
    r = q.check_duplicate_key(_keys(spark, ["a", "a", "b", None, None]), "t", "k").collect()[0]
    assert (r.failed_rows, r.status) == (4, "fail")


def test_revenue_fan_out(spark):
    opps = frame(spark, "crm_opportunities", [{"opportunity_id": "o", "amount": 100.0},
                                              {"opportunity_id": "o", "amount": 200.0}])
    rev = frame(spark, "revenue_source", [{"opportunity_id": "o", "amount_source": 100.0},
                                          {"opportunity_id": "o", "amount_source": 200.0}])
    assert q.revenue_joined(opps, rev).count() == 4
    assert q.revenue_mismatches(opps, rev).count() == 2


def _history(spark, counts):
    rows = [(dt.date(2026, 9, 1) + dt.timedelta(days=i), c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "snapshot_date date, row_count bigint")


def test_row_count_drop(spark):
    r = q.check_row_count_drop(_history(spark, [181, 180, 139]), "t").collect()[0]
    assert (r.status, r.failed_rows, r.detail) == ("fail", 139, "Row count changed by 22.8%")
    grow = q.check_row_count_drop(_history(spark, [100, 105]), "t").collect()[0]
    assert (grow.status, grow.detail) == ("pass", "Row count changed by -5.0%")
    single = q.check_row_count_drop(_history(spark, [100]), "t").collect()[0]
    assert (single.status, single.failed_rows, single.detail) == ("pass", 0, "Row count changed by 0.0%")


def test_valid_values_lists_offenders_like_python(spark):
    df = _keys(spark, ["a", "b ", None, "B", "b "])
    r = q.check_valid_values(df, "t", "k", ["a"]).collect()[0]
    assert r.failed_rows == 4
    assert r.detail == "k has invalid values: " + str(sorted({"b ", "B"}))


def test_freshness_without_values(spark):
    df = spark.createDataFrame([(None,)], "t timestamp_ntz")
    r = q.check_freshness(df, "x", "t", 2, dt.date(2026, 10, 1)).collect()[0]
    assert (r.status, r.failed_rows, r.detail) == ("fail", 1, "Newest record is unknown.")


def test_missing_values_counts_white_space(spark):
    df = _keys(spark, ["x", "", "  ", "\t\n", None])
    r = q.check_missing_values(df, "t", ["k"]).collect()[0]
    assert (r.failed_rows, r.detail) == (4, "k has 4 missing or blank value(s) (80.0%).")


def test_health_score_rounding(spark):
    rows = [("c", "t", "pass", 0, "") for _ in range(2)] + [("c", "t", "fail", 1, "")]
    df = spark.createDataFrame(rows, "check_name string, table_name string, status string, failed_rows bigint, "
                                     "detail string")
    r = q.health_score(df).collect()[0]
    assert (r.total_checks, r.passed_checks, r.failed_checks, r.health_score) == (3, 2, 1, 66.7)
    empty = q.health_score(df.limit(0)).collect()[0]
    assert empty.health_score == 0.0


def test_offender_list_quotes_like_python(spark):
    values = ["it's", 'say "hi"', "both ' and \"", "back\\slash", "plain"]
    df = _keys(spark, values)
    r = q.check_valid_values(df, "t", "k", ["none"]).collect()[0]
    assert r.detail == "k has invalid values: " + str(sorted(values))
