"""Queries whose results are stated by laws rather than SQL: approximate reach, cache export, write-back."""

from __future__ import annotations

import json

from readerscope.plans import jobs, loading, models
from readerscope.sources import Tables
from tests.oracle import duckdb_connection

EXACT_REACH = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events)
SELECT event_date, page_category, COUNT(*) AS events, COUNT(DISTINCT user_pseudo_id) AS visitors,
       COUNT(DISTINCT user_id) AS users
FROM ev GROUP BY 1, 2
"""


def test_approx_reach_error_law(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {(r.event_date, r.page_category): r for r in jobs.approx_event_reach(spark, root).collect()}
    want = duckdb_connection(root).execute(EXACT_REACH).fetchall()
    assert len(got) == len(want)
    within = 0
    for date, cat, events, visitors, users in want:
        row = got[(date, cat)]
        assert row.events == events
        for est, exact in ((row.visitors, visitors), (row.users, users)):
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.15 * exact
                within += abs(est - exact) <= 0.05 * exact
    large = sum(1 for _, _, _, v, u in want for x in (v, u) if x >= 100)
    assert within >= 0.95 * large


def test_persona_export_round_trip(spark, data_root):
    root = f"{data_root}/sf0.01"
    stored = {r.user_id: r for r in Tables(spark, root).feature_store.collect()}
    rows = models.persona_export(spark, root).collect()
    assert len(rows) == sum(1 for r in stored.values() if r.persona_label is not None)
    for r in rows:
        payload = json.loads(r.payload)
        s = stored[payload["user_id"]]
        assert r.cache_key == f"persona:public:{s.user_id}"
        assert payload["persona_label"] == s.persona_label and payload["cluster_id"] == s.cluster_id
        for c in ("subscription_propensity_score", "churn_propensity_score", "commerce_propensity_score"):
            assert payload[c] == (float(getattr(s, c)) if getattr(s, c) is not None else None)
        assert str(r.expires_at) == "2026-06-08 00:00:00"


def test_write_back_touches_only_scores(spark, data_root):
    root = f"{data_root}/sf0.01"
    stored = {r.user_id: r for r in Tables(spark, root).feature_store.collect()}
    out = {r.user_id: r for r in models.write_back_scores(spark, root).collect()}
    assert set(out) == set(stored)
    scored = {r.user_id: r.score for r in models.churn_propensity(spark, root).collect()}
    for uid, r in out.items():
        s = stored[uid]
        assert r.total_sessions == s.total_sessions and r.persona_label == s.persona_label
        assert r.subscription_propensity_score == s.subscription_propensity_score
        if uid in scored:
            assert abs(float(r.churn_propensity_score) - scored[uid]) <= 0.00005
            assert str(r.last_updated) == "2026-06-01 00:00:00"
        else:
            assert r.churn_propensity_score == s.churn_propensity_score and r.last_updated == s.last_updated


def test_samples_on_the_user_table(spark, data_root):
    root = f"{data_root}/sf0.01"
    n = Tables(spark, root).users.count()
    sample = [r.user_id for r in loading.exact_sample(spark, root).collect()]
    assert len(sample) == len(set(sample)) == n * 35 // 100
    cohorts = loading.allocate_cohorts(spark, root).collect()
    assert len(cohorts) == n and len({r.user_id for r in cohorts}) == n


def test_approx_reach_on_large_groups(spark):
    from pyspark.sql import functions as F

    from readerscope.operators import reports as rp
    # Three groups with 20,000, 2,000 and 60 distinct visitors; every visitor has three events.
    sizes = {"2026-05-01": 20000, "2026-05-02": 2000, "2026-05-03": 60}
    frames = []
    for day, n in sizes.items():
        frames.append(spark.range(n * 3).select(
            F.concat(F.lit(day), F.lit("-"), F.col("id").cast("string")).alias("event_id"),
            (F.col("id") % n).alias("user_id"),
            F.concat(F.lit("v"), (F.col("id") % n).cast("string")).alias("user_pseudo_id"),
            F.lit(day).cast("date").alias("event_date"),
            F.lit("sports").alias("page_category")))
    events = frames[0].unionByName(frames[1]).unionByName(frames[2])
    out = {str(r.event_date): r for r in rp.approx_event_reach(events).collect()}
    for day, n in sizes.items():
        row = out[day]
        assert row.events == 3 * n
        if n < 100:
            assert row.visitors == n and row.users == n
        else:
            assert abs(row.visitors - n) <= 0.05 * n and abs(row.users - n) <= 0.05 * n
