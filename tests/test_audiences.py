"""Clicks find the last page view, also across days and for busy readers; visits take in events without a session."""

from __future__ import annotations

import random

from readerscope.operators import audiences as au
from readerscope.operators import identity as idn
from readerscope.operators.timeline import Nearest, look_around
from tests.conftest import table, ts


def test_nearest_values_equal_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["busy", "busy", "busy", "b", None]), ts(f"2026-05-{rng.randint(1, 4):02} {rng.randint(0, 23):02}:00:00"), i,
             rng.choice([None, None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "who string, at timestamp_ntz, n int, v int")
    found = look_around(df, "who", "at", ["n"], last=Nearest("v"), earlier=Nearest("v", itself=False),
                        following=Nearest("v", after=True, itself=False))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [who" in plan and "_day" in plan
    assert found.count() == len(rows)
    for r in found.collect():
        mine = sorted((at, n, v) for who, at, n, v in rows if who == r.who and v is not None)
        before = [v for at, n, v in mine if (at, n) < (r.at, r.n)]
        after = [v for at, n, v in mine if (at, n) > (r.at, r.n)]
        assert r.earlier == (before[-1] if before else None) and r.following == (after[0] if after else None)
        assert r.last == (r.v if r.v is not None else r.earlier)


def test_clicks_are_credited_once(spark):
    views = spark.createDataFrame([
        ("b", 1, ts("2026-05-01 10:00:00"), "sports"), ("a", 1, ts("2026-05-01 10:00:00"), None), ("c", 1, ts("2026-05-03 09:00:00"), "opinion"),
        ("d", 2, ts("2026-05-03 09:00:00"), "sports")], "event_id string, user_id long, event_timestamp timestamp_ntz, page_category string")
    clicks = table(spark, "affiliate_clicks", [
        {"click_id": 1, "user_id": 1, "click_timestamp": ts("2026-05-01 10:00:00"), "converted": True},   # two views then: the smaller id
        {"click_id": 2, "user_id": 1, "click_timestamp": ts("2026-05-30 00:00:00")},                      # weeks after the view
        {"click_id": 3, "user_id": 2, "click_timestamp": ts("2026-05-03 08:59:59")},                      # before any view
        {"click_id": 4, "user_id": 9, "click_timestamp": ts("2026-05-03 08:59:59")}])
    found = {(r.page_category, r.viewed): (r.clicks, r.conversions) for r in au.commerce_attribution(clicks, views).collect()}
    assert found == {(None, True): (1, 1), ("opinion", True): (1, 0), (None, False): (2, 0)}


def test_runs_without_a_session_join_their_neighbours(spark):
    times = [("09:00", "s1"), ("09:20", None), ("09:45", None), ("10:10", "s2"),  # joins the session before
             ("11:00", None), ("11:10", "s3"), ("13:00", None), ("23:50", None)]
    rows = [{"event_id": str(i), "user_pseudo_id": "p", "session_id": s, "event_timestamp": ts(f"2026-05-01 {t}:00"), "engagement_time_msec": 5}
            for i, (t, s) in enumerate(times)]
    rows.append({**rows[-1], "event_id": "9", "event_timestamp": ts("2026-05-02 00:10:00")})  # goes on after midnight
    found = {(r.session_id, r.first_event_at.hour): (r.event_count, r.added_events, r.bounced)
             for r in idn.sessionize_events(table(spark, "web_events", rows + rows[:1])).collect()}
    assert found == {("s1", 9): (3, 2, False), ("s2", 10): (1, 0, True), ("s3", 11): (2, 1, False), (None, 13): (1, 1, True), (None, 23): (2, 2, False)}
