"""Clustering recovers planted personas; quality scores match brute-force NumPy."""

from __future__ import annotations

import json

import numpy as np
import pytest

from readerscope import schemas
from readerscope.operators import segmentation as sg

DIMS = len(schemas.MODEL_FEATURES)


def _blobs(spark, sizes=(60, 40, 25), spread=0.3, seed=1):
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    uid = 0
    for c, n in enumerate(sizes):
        center = np.zeros(DIMS)
        center[c * 3] = 6.0
        for _ in range(n):
            rows.append((uid, [float(x) for x in center + rng.normal(0, spread, DIMS)]))
            truth[uid] = c
            uid += 1
    return spark.createDataFrame(rows, "user_id BIGINT, scaled ARRAY<DOUBLE>"), truth, np.array([r[1] for r in rows])


def _brute_silhouette(x, labels):
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_kmeans_recovers_planted_clusters(spark):
    df, truth, x = _blobs(spark)
    run = sg.cluster_kmeans(df, k=3, seed=42, n_init=3)
    rows = run.assignments.collect()
    table = {}
    for r in rows:
        table[(truth[r.user_id], r.cluster_id)] = table.get((truth[r.user_id], r.cluster_id), 0) + 1
    assert sg.adjusted_rand_index([(a, b, n) for (a, b), n in table.items()]) == 1.0
    sizes = sorted({c: sum(1 for r in rows if r.cluster_id == c) for c in range(3)}.items())
    assert [s for _, s in sizes] == [60, 40, 25]
    for c in range(3):
        members = np.array([r.scaled for r in rows if r.cluster_id == c])
        assert np.allclose(members.mean(axis=0), run.centers[c], rtol=1e-6, atol=1e-9)
    for r in rows:
        dists = [np.linalg.norm(np.array(r.scaled) - np.array(c)) for c in run.centers]
        assert int(np.argmin(dists)) == r.cluster_id
        assert abs(dists[r.cluster_id] - r.distance) < 1e-9


def test_kmeans_without_a_fixed_point_is_an_error(spark):
    df, _, _ = _blobs(spark, spread=4.0)
    with pytest.raises(RuntimeError, match="not converged"):
        sg.cluster_kmeans(df, k=5, n_init=1, most_iter=1)


def test_kmeans_settles_though_sums_differ_in_their_last_digits(spark, monkeypatch):
    df, _, _ = _blobs(spark)
    tolerances = []
    fit = sg.KMeans
    monkeypatch.setattr(sg, "KMeans", lambda **given: tolerances.append(given["tol"]) or fit(**given))
    sg.cluster_kmeans(df, k=3, n_init=1)
    assert 1e-12 < tolerances[-1] < 1e-6


def test_bisecting_recovers_planted_clusters(spark):
    df, truth, _ = _blobs(spark)
    run = sg.cluster_bisecting(df, k=3)
    rows = run.assignments.collect()
    assert {(truth[r.user_id], r.cluster_id) for r in rows} == {(0, 0), (1, 1), (2, 2)}  # ids go by size
    for r in rows:
        assert r.distance == pytest.approx(np.linalg.norm(np.array(r.scaled) - np.array(run.centers[r.cluster_id])))


def test_mixture_recovers_planted_clusters_with_memberships(spark):
    df, truth, _ = _blobs(spark, sizes=(200, 150, 100))
    rows = sg.cluster_gmm(df, k=3).assignments.collect()
    assert {(truth[r.user_id], r.cluster_id) for r in rows} == {(0, 0), (1, 1), (2, 2)}
    for r in rows:
        assert sum(r.membership) == pytest.approx(1.0)
        assert int(np.argmax(r.membership)) == r.cluster_id


def test_silhouette_matches_brute_force(spark):
    df, truth, x = _blobs(spark, sizes=(30, 20, 1, 15), spread=2.5, seed=3)
    labels = np.array([truth[i] for i in range(len(x))])
    assigned = spark.createDataFrame([(i, int(labels[i]), [float(v) for v in x[i]]) for i in range(len(x))],
                                     "user_id BIGINT, cluster_id INT, scaled ARRAY<DOUBLE>")
    got = sg.silhouette_score(assigned).collect()[0]
    assert got.sample_size == len(x)
    assert abs(got.silhouette - _brute_silhouette(x, labels)) <= 1e-9 * abs(got.silhouette)


def test_silhouettes_of_several_runs_share_the_sample(spark, monkeypatch):
    df, truth, x = _blobs(spark, spread=2.0)
    labels = [np.array([truth[i] for i in range(len(x))]), np.arange(len(x)) % 2]
    assigned = df.join(spark.createDataFrame([(i, int(labels[0][i]), int(labels[1][i])) for i in range(len(x))],
                                             "user_id BIGINT, a INT, b INT"), "user_id")
    sent = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: sent.append(len(value)) or broadcast(value))
    got = {r.run: r.silhouette for r in sg.silhouettes(assigned, ["a", "b"]).collect()}
    assert sent == [len(x)]
    for run, found in got.items():
        assert abs(found - _brute_silhouette(x, labels[run])) <= 1e-9


def test_silhouette_sample_is_bounded(spark):
    df, truth, x = _blobs(spark, sizes=(80, 70), spread=1.0, seed=5)
    labels = np.array([truth[i] for i in range(len(x))])
    assigned = spark.createDataFrame([(i, int(labels[i]), [float(v) for v in x[i]]) for i in range(len(x))],
                                     "user_id BIGINT, cluster_id INT, scaled ARRAY<DOUBLE>")
    got = sg.silhouette_score(assigned, sample_size=100).collect()[0]
    assert got.sample_size == 100
    assert abs(got.silhouette - _brute_silhouette(x, labels)) < 0.05


def test_adjusted_rand_index_known_values():
    same = [(0, 1, 5), (1, 0, 5)]
    assert sg.adjusted_rand_index(same) == 1.0
    # Hubert-Arabie example: two 2-cluster partitions of 6 items.
    value = sg.adjusted_rand_index([(0, 0, 2), (0, 1, 1), (1, 1, 3)])
    assert abs(value - 0.3243243243) < 1e-9


def test_profile_and_naming(spark):
    centroid_a = [0.0] * DIMS
    centroid_a[schemas.MODEL_FEATURES.index("ratio_sports")] = 2.0
    centroid_a[schemas.MODEL_FEATURES.index("nl_sports_alerts")] = 1.0
    centroid_b = [-0.1] * DIMS
    rows = [(1, 0, centroid_a), (2, 0, centroid_a), (3, 1, centroid_b)]
    assigned = spark.createDataFrame(rows, "user_id BIGINT, cluster_id INT, scaled ARRAY<DOUBLE>")
    profile = sg.cluster_profile(assigned)
    p = {r.cluster_id: r for r in profile.collect()}
    assert p[0].size == 2 and p[0].top_features[:2] == ["ratio_sports", "nl_sports_alerts"]
    assert p[1].top_features == list(schemas.MODEL_FEATURES[:5])
    names = {r.cluster_id: r.persona_label for r in sg.name_personas(profile).collect()}
    assert names == {0: "sports_focused", 1: "casual_reader"}


def test_ensemble_majority_vote(spark):
    a = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "user_id BIGINT, cluster_id INT")
    b = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, 5)], "user_id BIGINT, cluster_id INT")
    c = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "user_id BIGINT, cluster_id INT")
    out = {r.user_id: r.cluster_id for r in sg.cluster_ensemble([a, b, c], best=0).collect()}
    assert out == {1: 0, 2: 0, 3: 1, 4: 1}


def test_segment_writes_model_columns(spark):
    import decimal

    from pyspark.sql import functions as F

    from readerscope.plans.weekly import segment
    from tests.conftest import table

    # Made-up feature rows: three groups of readers with distinct habits, plus short histories.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(90):
        group = i % 3
        rows.append({
            "user_id": i, "total_sessions": 20 + int(rng.integers(0, 5)), "total_pageviews": 100,
            "ratio_sports": decimal.Decimal("0.8000") if group == 0 else decimal.Decimal("0.0500"),
            "total_comments": 40 if group == 1 else 0,
            "conversion_rate": decimal.Decimal("0.5000") if group == 2 else decimal.Decimal("0.0000"),
            "total_affiliate_clicks": 30 if group == 2 else 1,
            "days_since_last_visit": int(rng.integers(1, 30)),
        })
    rows += [{"user_id": 1000 + i, "total_sessions": 1, "ratio_sports": decimal.Decimal("0.9000")} for i in range(5)]
    features = table(spark, "feature_store", rows)
    from readerscope import schemas
    from readerscope.operators.features import zero_impute
    filled = features.select(*[zero_impute(F.col(c), t).alias(c)
                               if t not in ("string", "timestamp_ntz") and c not in schemas.MODEL_OUTPUTS
                               else F.col(c) for c, t in features.dtypes])
    scored, gate = segment(filled, previous_score=None, algorithms=("kmeans",), k_values=(3,))
    out = {r.user_id: r for r in scored.collect()}
    assert len(out) == 95
    clustered = [r for uid, r in out.items() if uid < 1000]
    assert {r.cluster_id for r in clustered} == {0, 1, 2}
    assert all(r.algorithm_used == "kmeans" and r.churn_propensity_score is not None for r in clustered)
    assert {r.persona_label for r in clustered} >= {"sports_focused", "social_engager", "high_value_shopper"}
    assert all(out[1000 + i].persona_label == "sports_cold_start" and out[1000 + i].cluster_id is None
               for i in range(5))
    assert out[0].total_pageviews == 100
    checks = {r.check: r for r in gate.collect()}
    assert checks["silhouette_min"].passed and checks["gate"].passed
    for r in clustered:
        soft = json.loads(r.soft_persona_scores)
        assert set(soft) == set(sg.PERSONAS) and sum(soft.values()) == pytest.approx(1, abs=1e-5)
    assert all(out[1000 + i].soft_persona_scores is None for i in range(5))


def test_soft_scores_add_up_memberships_by_persona(spark):
    members = spark.createDataFrame([(1, [0.5, 0.3, 0.2]), (2, [0.0, 0.0, 1.0])], "user_id BIGINT, membership ARRAY<DOUBLE>")
    names = spark.createDataFrame([(0, "loyalist"), (1, "casual_reader"), (2, "loyalist")], "cluster_id INT, persona_label STRING")
    found = {r.user_id: dict(zip(sg.PERSONAS, r.scores)) for r in sg.soft_persona_scores(members, names).collect()}
    assert found[1]["loyalist"] == pytest.approx(0.7) and found[1]["casual_reader"] == pytest.approx(0.3)
    assert found[2]["loyalist"] == 1.0 and found[2]["sports_focused"] == 0.0 and len(found[2]) == 9


def test_density_finds_planted_groups_and_outliers(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.eye(DIMS)[(i % 3) * 3] * 12 + rng.normal(0, 0.05, DIMS)]) for i in range(150)]
    # Outliers lie on the groups' axes, so the projection keeps all distances.
    rows += [(1000 + i, [float(x) for x in np.eye(DIMS)[(i % 3) * 3] * (60 + 20 * i)]) for i in range(5)]
    found = {r.user_id: r for r in sg.density_discovery(
        spark.createDataFrame(rows, "user_id BIGINT, scaled ARRAY<DOUBLE>"), eps=6.0).collect()}
    groups = [{found[i].density_cluster for i in range(g, 150, 3)} for g in range(3)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
    assert all(found[1000 + i].is_noise for i in range(5)) and not any(found[i].is_noise for i in range(150))


def test_clear_groups_are_stable_and_selected(spark):
    df, _, _ = _blobs(spark)
    stability = sg.cluster_stability(df, k=3, algorithm="bisecting_kmeans").collect()
    assert len(stability) == 4 and all(r.passed and r.adjusted_rand_index == 1.0 for r in stability)
    runs = sg.select_model(df, k_values=(2, 3), weights={"silhouette": 1.0, "interpretability": 0.0, "stability": 0.2}).collect()
    assert {(r.algorithm, r.k) for r in runs} == {(a, k) for a in ("kmeans", "bisecting_kmeans", "gmm") for k in (2, 3)}
    best = [r for r in runs if r.selected]
    assert len(best) == 1 and best[0].k == 3 and best[0].stability == 1.0


def test_a_sweep_of_mixtures_fits_one_projection(spark, monkeypatch):
    made = []

    class Counted(sg.PCA):
        def fit(self, *args):
            made.append(1)
            return super().fit(*args)

    monkeypatch.setattr(sg, "PCA", Counted)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=46) + 8 * (i % 2)).tolist()) for i in range(60)]
    scaled = spark.createDataFrame(rows, "user_id BIGINT, scaled ARRAY<DOUBLE>")
    found = sg.select_model(scaled, ("gmm",), (2, 3), stability_seeds=(42, 43)).collect()
    assert len(found) == 2 and len(made) == 1
