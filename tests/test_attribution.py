import datetime as dt

from frames import frame

from adsentry.operators import attribution as att

AS_OF = dt.datetime(2026, 10, 1)
DAY = dt.datetime(2026, 9, 1)


def _deal(opp, amount, close=None, acct=1, updated=DAY, stage="Open"):
    return {"opportunity_id": opp, "account_id": acct, "stage_name": stage, "created_at": DAY,
            "close_date": close, "amount": amount, "updated_at": updated}


def _touch(tid, opp, day, acct=1, camp="c1", ctype="Webinar", channel="Email"):
    return {"touchpoint_id": tid, "opportunity_id": opp, "account_id": acct, "campaign_id": camp,
            "campaign_type": ctype, "channel": channel, "touch_date": DAY + dt.timedelta(days=day)}


def test_position_weights_for_one_to_four_touches(spark):
    deals = frame(spark, "crm_opportunities", [_deal(f"o{n}", 1000.0) for n in range(1, 5)])
    touches = frame(spark, "crm_touchpoints", [
        _touch(f"t{n}-{i}", f"o{n}", i, camp=f"c{i}") for n in range(1, 5) for i in range(n)
    ])
    out = att.campaign_influence(deals, touches, AS_OF)
    got = {}
    for r in out.collect():
        got.setdefault(r.opportunity_id, []).append((r.touch_sequence, round(r.weighted_influence, 6)))
    assert [w for _, w in sorted(got["o1"])] == [1000.0]
    assert [w for _, w in sorted(got["o2"])] == [500.0, 500.0]
    assert [w for _, w in sorted(got["o3"])] == [400.0, 200.0, 400.0]
    assert [w for _, w in sorted(got["o4"])] == [400.0, 100.0, 100.0, 400.0]
    sums = {r.opportunity_id: (r.f, r.l, r.e) for r in out.groupBy("opportunity_id").agg(
        {"first_touch_influence": "sum", "last_touch_influence": "sum", "even_touch_influence": "sum"}
    ).toDF("opportunity_id", "f", "l", "e").collect()}
    for opp, (f, last, even) in sums.items():
        assert round(f, 6) == round(last, 6) == round(even, 6) == 1000.0, opp


def test_duplicate_business_key_flags_both_rows_and_credits_lower_id(spark):
    deals = frame(spark, "crm_opportunities", [_deal("o1", 100.0)])
    touches = frame(spark, "crm_touchpoints", [_touch("t2", "o1", 0), _touch("t1", "o1", 0)])
    quality = att.touchpoint_quality(deals, touches).collect()
    assert sorted((r.touchpoint_id, r.issue_type) for r in quality) == [
        ("t1", "duplicate_touchpoint"), ("t2", "duplicate_touchpoint")]
    credited = att.campaign_influence(deals, touches, AS_OF).collect()
    assert [r.touchpoint_id for r in credited] == ["t1"]


def test_issue_precedence_and_null_handling(spark):
    close = DAY + dt.timedelta(days=5)
    deals = frame(spark, "crm_opportunities", [_deal("o1", 100.0, close=close), _deal("o2", float("nan"))])
    touches = frame(spark, "crm_touchpoints", [
        _touch("late", "o1", 9),
        {**_touch("undated", "o1", 0), "touch_date": None},
        _touch("orphan", "missing", 0, ctype=None),
        _touch("other_acct", "o1", 1, acct=2),
        {**_touch("null_acct", "o1", 2), "account_id": None},
        _touch("nf", "missing", 0),
        _touch("ok", "o2", 0),
    ])
    issues = dict((r.touchpoint_id, r.issue_type) for r in att.touchpoint_quality(deals, touches).collect())
    assert issues == {
        "late": "touch_after_close", "undated": "missing_touch_date", "orphan": "missing_campaign_type",
        "other_acct": "account_mismatch", "null_acct": "account_mismatch", "nf": "opportunity_not_found",
    }
    influence = {r.touchpoint_id: r for r in att.campaign_influence(deals, touches, AS_OF).collect()}
    assert influence["ok"].weighted_influence is None and influence["ok"].amount is None
    assert influence["ok"].days_before_close_or_today == 30


def test_latest_deal_version_wins(spark):
    deals = frame(spark, "crm_opportunities", [
        _deal("o1", 100.0, updated=DAY), _deal("o1", 300.0, updated=DAY + dt.timedelta(days=1)),
        _deal("o1", 900.0, updated=None),
    ])
    got = att.latest_deals(deals).collect()
    assert [(r.opportunity_id, r.amount) for r in got] == [("o1", 300.0)]
