"""Exposure numbers and shared users on small logs built here."""

import datetime as dt

from frames import frame

from adsentry.operators import reach


def _row(auction, item, user, minute=0, won=1, **more):
    return {"auction_id": auction, "line_item_id": item, "uniq_imp_id": user, "advertiser_id": 1, "has_won": won, "has_click": 0,
            "has_conv": 0, "cost": 1_000_000, "request_time": dt.datetime(2026, 9, 1) + dt.timedelta(minutes=minute), **more}


def test_exposures_are_numbered_across_days_and_ties(spark):
    rows = [_row(f"a{i:04}", 7, "u", i * 600) for i in range(300)]
    rows += [_row("b2", 7, "v", 5, has_click=1), _row("b1", 7, "v", 5), _row("b1", 7, "v", 5), _row("n", 7, None), _row("l", 7, "v", 0, 0)]
    got = {r.exposure: (r.impressions, r.clicks, r.click_rate) for r in reach.exposure_response(frame(spark, "auction_log", rows)).collect()}
    assert got == {1: (2, 0, 0.0), 2: (2, 1, 0.5), **{i: (1, 0, 0.0) for i in range(3, 301)}}


def test_user_of_very_many_line_items(spark):
    n = 1500
    rows = [_row(f"a{i}", i, "everywhere") for i in range(n)] + [_row("x", 3, "u"), _row("y", 5, "u"), _row("z", 5, "w"), _row("z", 5, "w")]
    rows += [_row("other account", 3, "w", advertiser_id=2), _row("no user", 4, None)]
    overlap = reach.line_item_overlap(frame(spark, "auction_log", rows)).cache()
    assert overlap.count() == n * (n - 1) // 2
    assert [tuple(r) for r in overlap.filter("shared_users > 1").collect()] == [(1, 3, 5, 2, 3, 2, 1.0)]
    overlap.unpersist()
