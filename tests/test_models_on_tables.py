"""Jobs whose output is partly open, checked on the sf0.01 tables by their laws."""

from __future__ import annotations

import numpy as np

from readerscope.plans import loading, models
from tests.oracle import duckdb_connection

BRIDGE_WITHOUT_IDS = """
WITH ev AS (SELECT user_pseudo_id, user_id, event_timestamp FROM web_events),
obs AS (SELECT user_pseudo_id, arg_min(user_id, (event_timestamp, user_id)) FILTER (WHERE user_id IS NOT NULL) AS derived,
               MIN(event_timestamp) AS f, MAX(event_timestamp) AS l FROM ev GROUP BY 1)
SELECT COALESCE(b.user_pseudo_id, o.user_pseudo_id) AS user_pseudo_id, COALESCE(b.user_id, o.derived) AS user_id,
       LEAST(b.first_seen_at, o.f) AS first_seen_at, GREATEST(b.last_seen_at, o.l) AS last_seen_at
FROM identity_bridge b FULL OUTER JOIN obs o ON b.user_pseudo_id = o.user_pseudo_id
WHERE b.bridge_id IS NOT NULL OR o.derived IS NOT NULL
"""


def test_identity_bridge_matches_sql_and_keeps_ids(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = loading.build_identity_bridge(spark, root)
    got = sorted(tuple(r) for r in out.select("user_pseudo_id", "user_id", "first_seen_at", "last_seen_at").collect())
    want = sorted(tuple(r) for r in duckdb_connection(root).execute(BRIDGE_WITHOUT_IDS).fetchall())
    assert got == want
    ids = [r.bridge_id for r in out.select("bridge_id").collect()]
    assert len(ids) == len(set(ids))
    stored = {r.user_pseudo_id: r.bridge_id for r in spark.read.parquet(f"{root}/identity_bridge.parquet").collect()}
    kept = {r.user_pseudo_id: r.bridge_id for r in out.collect() if r.user_pseudo_id in stored}
    assert kept == stored


def test_kmeans_laws_on_reader_vectors(spark, data_root):
    root = f"{data_root}/sf0.01"
    assigned = models.cluster_kmeans(spark, root).collect()
    scaled = {r.user_id: np.array(r.scaled) for r in models.standardize_features(spark, root).collect()}
    labels = sorted({r.cluster_id for r in assigned})
    assert labels == list(range(9))
    members = {c: [r.user_id for r in assigned if r.cluster_id == c] for c in labels}
    sizes = [(len(members[c]), min(members[c])) for c in labels]
    assert sizes == sorted(sizes, key=lambda s: (-s[0], s[1]))
    centers = {c: np.mean([scaled[u] for u in members[c]], axis=0) for c in labels}
    for r in assigned:
        d = {c: np.linalg.norm(scaled[r.user_id] - centers[c]) for c in labels}
        best = min(d.values())
        assert d[r.cluster_id] <= best * (1 + 1e-6) + 1e-9
        assert abs(d[r.cluster_id] - r.distance) <= 1e-6 * max(1.0, r.distance)
