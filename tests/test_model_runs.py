"""A recorded model scores readers as the run that made it did, and its measurements equal plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from readerscope.operators import model_runs as mr
from readerscope.plans import models
from readerscope.sources import checkpointed


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_stored_model_gives_last_weeks_scores_again(spark, root):
    features = models.stored_features(spark, root)
    model = models.stored_model(features)
    got = {r["user_id"]: r for r in mr.infer_personas(features, model).collect()}
    assert len(got) == features.count()
    few = {r["user_id"] for r in features.filter("total_sessions < 5").collect()}
    assert few == {u for u, r in got.items() if r["is_cold_start"]} and all(got[u]["cluster_id"] is None for u in few)
    for r in models.centroid_distances(spark, root).collect():
        assert (got[r["user_id"]]["cluster_id"], got[r["user_id"]]["persona_label"]) == (r["nearest_cluster_id"], r["nearest_label"])
    for name in ("subscription_propensity", "churn_propensity", "commerce_propensity"):
        for r in getattr(models, name)(spark, root).collect():
            assert got[r["user_id"]][f"{name}_score"] == pytest.approx(r["score"], rel=1e-9)
    # Nobody's result depends on who else is scored.
    some = mr.infer_personas(features.filter("user_id % 7 = 1"), model).collect()
    assert some and all(tuple(r)[:3] == tuple(got[r["user_id"]])[:3] and r[3] == pytest.approx(got[r["user_id"]][3]) for r in some)


def test_without_clusters_everyone_is_a_cold_start(spark, root):
    features = models.stored_features(spark, root).withColumn("cluster_id", F.lit(None).cast("smallint"))
    assert mr.infer_personas(features, models.stored_model(features)).filter("is_cold_start").count() == features.count()


def test_recorded_runs_stay_and_can_be_restored(spark, root, tmp_path):
    folder = str(tmp_path / "runs")
    found = {(r["metric"], r["subject"]): r["value"] for r in models.record_model_run(spark, root, folder).collect()}
    first = models.restore_model(spark, folder)
    models.record_model_run(spark, root, folder)
    assert models.restore_model(spark, folder, 1) == first == models.stored_model(models.stored_features(spark, root))
    with pytest.raises(FileNotFoundError):
        models.restore_model(spark, folder, 3)
    rows = checkpointed(models.stored_assignment(models.stored_features(spark, root))).collect()
    values, clusters = np.array([r["scaled"] for r in rows]), np.array([r["cluster_id"] for r in rows])
    means = np.stack([values[clusters == c].mean(0) for c in clusters])
    spread = values.var(0)
    expected = np.where(values.min(0) == values.max(0), 0, means.var(0) / np.where(spread > 0, spread, 1))
    importance = [v for (metric, _), v in found.items() if metric == "feature_importance"]
    assert importance == pytest.approx(expected.tolist(), abs=1e-9)
    assert found["readers", "all"] == len(rows) and found["clusters", "all"] == len(set(clusters.tolist()))
    assert sum(v for (metric, _), v in found.items() if metric == "persona_share") == pytest.approx(1)
