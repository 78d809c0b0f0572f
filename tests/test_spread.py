"""Large tables stay spread over many tasks, with the same results."""

from __future__ import annotations

from readerscope.operators import quality as qa
from readerscope.operators.identity import stitch_web_events
from readerscope.operators.timeline import Nearest, by_day, look_around
from readerscope.plans import loading
from tests.conftest import table, ts


def _clicks(spark):
    return table(spark, "affiliate_clicks", [{"click_id": i, "user_id": user} for i, user in enumerate([1, 2, None, 3, 3, None])])


def test_rows_do_not_move_to_find_unknown_users(spark, monkeypatch):
    users = spark.createDataFrame([(1,), (2,)], "user_id BIGINT")
    marked = qa.constraint_reasons(_clicks(spark), "affiliate_clicks", users, not_null=())
    assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    found = {r.click_id: r.reasons for r in marked.collect()}
    assert found == {i: ["foreign_key:user_id"] if i in (3, 4) else [] for i in range(6)}
    monkeypatch.setattr(qa, "MOST_SENT_IDS", 0)
    again = qa.constraint_reasons(_clicks(spark), "affiliate_clicks", users, not_null=())
    assert again.columns == marked.columns and {r.click_id: r.reasons for r in again.collect()} == found


def test_rows_dealt_out_by_day_are_looked_around_in_place(spark):
    rows = spark.createDataFrame([("a", ts("2026-01-01 10:00"), 1), ("a", ts("2026-01-02 10:00"), 2), (None, ts("2026-01-02 11:00"), 3),
                                  (None, ts("2026-01-04 11:00"), 4)], "who STRING, at TIMESTAMP_NTZ, n INT")
    found = look_around(by_day(rows, "who", "at"), "who", "at", ["n"], last=Nearest("n", itself=False))
    assert {r.n: r.last for r in found.collect()} == {1: None, 2: 1, 3: None, 4: 3}


def test_loads_are_dealt_out_by_key(spark, tmp_path, monkeypatch):
    plans, check = [], qa.constraint_reasons
    monkeypatch.setattr(qa, "constraint_reasons", lambda df, *a: plans.append(df._jdf.queryExecution().analyzed().toString()) or check(df, *a))
    users = spark.createDataFrame([(1,)], "user_id BIGINT")
    loading.ingest_export(spark, _clicks(spark), users, "affiliate_clicks", f"{tmp_path}/t", f"{tmp_path}/q")
    assert "RepartitionByExpression [click_id" in plans[0]


def test_events_are_dealt_out_before_copies_are_removed(spark):
    events = table(spark, "web_events", [{"event_id": "a", "user_pseudo_id": "p"}] * 2 + [{"user_pseudo_id": "q", "user_id": 2}] * 2)
    bridge = spark.createDataFrame([("p", 1)], "user_pseudo_id STRING, user_id BIGINT")
    stitched = stitch_web_events(events, bridge)
    plan = stitched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2  # below the signed-in and the anonymous events
    assert sorted((r.user_id, r.stitched) for r in stitched.collect()) == [(1, True), (2, False)]
