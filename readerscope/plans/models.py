"""Segmentation and scoring jobs over a tenant's stored feature table."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config
from readerscope.operators import features as fe
from readerscope.operators import loads as ld
from readerscope.operators import model_runs as mr
from readerscope.operators import personas as ps
from readerscope.operators import scoring as sc
from readerscope.operators import segmentation as sg
from readerscope.plans.jobs import current_features
from readerscope.sources import SnapshotTable, Tables, checkpointed, new_workspace


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).feature_store


def stored_assignment(features: DataFrame, scaled: DataFrame | None = None) -> DataFrame:
    """The stored clustering: ``cluster_id`` of eligible users that have one, with their scaled vectors."""
    scaled = scaled if scaled is not None else sg.scaled_features(features)
    clustered = features.filter((F.col("total_sessions") >= config.MIN_SESSIONS_FOR_CLUSTERING)
                                & F.col("cluster_id").isNotNull()).select("user_id", "cluster_id")
    return clustered.join(scaled, "user_id")


def previous_cluster_score(features: DataFrame) -> float | None:
    """The stored run's silhouette: the most common non-null ``cluster_score``."""
    rows = (features.filter(F.col("cluster_score").isNotNull()).groupBy("cluster_score")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "cluster_score").limit(1).collect())
    return float(rows[0]["cluster_score"]) if rows else None


def previous_choice(features: DataFrame) -> tuple[str, int]:
    """(algorithm, number of clusters) of the stored run, which the last model selection chose; the defaults if there is none."""
    rows = (features.filter(F.col("algorithm_used").isin("kmeans", "bisecting_kmeans", "gmm")).groupBy("algorithm_used")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("cluster_id").alias("k"))
            .orderBy(F.desc("n"), "algorithm_used").limit(1).collect())
    return (rows[0]["algorithm_used"], max(2, rows[0]["k"])) if rows else ("bisecting_kmeans", config.DEFAULT_K)


def _centroids(assigned: DataFrame) -> list[tuple[int, str, list[float]]]:
    profile = sg.cluster_profile(assigned)
    return sg.named_centroids(profile, sg.name_personas(profile))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return sg.feature_matrix(stored_features(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled vectors; the per-position statistics are published as a table for reuse."""
    matrix = sg.feature_matrix(stored_features(spark, root))
    scaled, (means, sds) = sg.standardize(matrix)
    stats = SnapshotTable(spark, f"{new_workspace(spark, 'scaling')}/scaling_stats")
    stats.publish(sg.stats_frame(spark, means, sds).coalesce(1))
    return scaled


def cluster_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """K-means with k=9, best of three seeded starts; the run's cost, k and seed are recorded."""
    scaled = checkpointed(sg.scaled_features(stored_features(spark, root)))
    run = sg.cluster_kmeans(scaled, config.DEFAULT_K, config.SEED, n_init=3)
    out = checkpointed(run.assignments.select("user_id", "cluster_id", "distance"))
    cost = out.agg(F.sum(F.col("distance") * F.col("distance"))).collect()[0][0]
    log = SnapshotTable(spark, f"{new_workspace(spark, 'model_runs')}/model_runs")
    log.publish(spark.createDataFrame([(run.algorithm, run.k, run.seed, float(cost))],
                                      "algorithm STRING, k INT, seed INT, cost DOUBLE"))
    return out


def cluster_bisecting(spark: SparkSession, root: str) -> DataFrame:
    scaled = checkpointed(sg.scaled_features(stored_features(spark, root)))
    return sg.cluster_bisecting(scaled, config.DEFAULT_K, config.SEED).assignments.select(
        "user_id", "cluster_id", "distance")


def cluster_gmm(spark: SparkSession, root: str) -> DataFrame:
    scaled = checkpointed(sg.scaled_features(stored_features(spark, root)))
    return sg.cluster_gmm(scaled, config.DEFAULT_K, config.SEED).assignments.select(
        "user_id", "cluster_id", "membership", "soft_persona_scores")


def density_discovery(spark: SparkSession, root: str) -> DataFrame:
    scaled = checkpointed(sg.scaled_features(stored_features(spark, root)))
    return sg.density_discovery(scaled)


def cluster_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Consensus of k-means, bisecting k-means and a Gaussian mixture; the best-silhouette run leads."""
    scaled = checkpointed(sg.scaled_features(stored_features(spark, root)))
    runs = [sg.cluster_kmeans(scaled), sg.cluster_bisecting(scaled), sg.cluster_gmm(scaled)]
    sils = [sg.silhouette_score(r.assignments).collect()[0]["silhouette"] or 0.0 for r in runs]
    best = max(range(len(runs)), key=lambda i: (sils[i], -i))
    return sg.cluster_ensemble([r.assignments.select("user_id", "cluster_id") for r in runs], best)


def cluster_stability(spark: SparkSession, root: str) -> DataFrame:
    scaled = checkpointed(sg.scaled_features(stored_features(spark, root)))
    return sg.cluster_stability(scaled)


def select_model(spark: SparkSession, root: str) -> DataFrame:
    scaled = sg.scaled_features(stored_features(spark, root))
    return sg.select_model(scaled)


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    return sg.silhouette_score(stored_assignment(stored_features(spark, root)))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    return sg.cluster_profile(stored_assignment(stored_features(spark, root)))


def name_personas(spark: SparkSession, root: str) -> DataFrame:
    return sg.name_personas(sg.cluster_profile(stored_assignment(stored_features(spark, root))))


def centroid_distances(spark: SparkSession, root: str) -> DataFrame:
    features = stored_features(spark, root)
    scaled = sg.scaled_features(features)
    return sg.centroid_distances(scaled, _centroids(stored_assignment(features, scaled)))


def _scores(spark: SparkSession, root: str, which: str) -> DataFrame:
    features = stored_features(spark, root)
    scaled = sg.scaled_features(features)
    if which == "churn":
        return sc.churn_propensity(scaled)
    distances = sg.centroid_distances(scaled, _centroids(stored_assignment(features, scaled)))
    if which == "subscription":
        return sc.subscription_propensity(scaled, distances)
    return sc.commerce_propensity(scaled, distances)


def subscription_propensity(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "subscription")


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "churn")


def commerce_propensity(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, "commerce")


def stored_model_gate(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Gate rows for the stored clustering against the stored previous score."""
    assigned = stored_assignment(features)
    sil = sg.silhouette_score(assigned).collect()[0]["silhouette"]
    sizes = [r["n"] for r in assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()]
    return sc.model_gate(sil, previous_cluster_score(features), sizes, spark)


def model_gate(spark: SparkSession, root: str) -> DataFrame:
    return stored_model_gate(spark, stored_features(spark, root))


def write_back_scores(spark: SparkSession, root: str) -> DataFrame:
    """Write churn scores into the stored table as a new snapshot, switched to only if the gate passes.

    The written snapshot is returned either way; a failed gate leaves readers on
    the previous version.
    """
    features = stored_features(spark, root)
    table = SnapshotTable(spark, f"{new_workspace(spark, 'write_back')}/feature_store")
    table.publish(features, note="stored")
    scores = sc.churn_propensity(sg.scaled_features(features))
    staged = table.stage(ld.write_back_column(features, scores, "churn_propensity_score"))
    gate = stored_model_gate(spark, features)
    if bool(gate.filter(F.col("check") == "gate").collect()[0]["passed"]):
        table.commit(staged, note="churn scores")
    cols = ["user_id", "total_sessions", "persona_label", "cluster_id", "last_updated",
            "subscription_propensity_score", "churn_propensity_score", "commerce_propensity_score"]
    return staged.read().select(*cols)


def cold_start_persona(spark: SparkSession, root: str) -> DataFrame:
    return ps.cold_start_persona(current_features(spark, root))


def persona_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every user id is requested; there is no cap on the batch size."""
    t = Tables(spark, root)
    return ps.persona_lookup(t.users.select("user_id"), t.feature_store, current_features(spark, root))


def persona_export(spark: SparkSession, root: str) -> DataFrame:
    """Cache entries written as a JSON-lines folder, then returned."""
    entries = ps.persona_export(stored_features(spark, root), "public", config.AS_OF)
    path = f"{new_workspace(spark, 'persona_cache')}/entries"
    entries.write.mode("errorifexists").json(path)
    return spark.read.schema("cache_key STRING, payload STRING, expires_at TIMESTAMP_NTZ").json(path)


def soft_persona_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each clustered reader's score for every persona; also written as JSON into a new version of the feature table."""
    features = stored_features(spark, root)
    scaled = checkpointed(sg.scaled_features(features))
    assigned = checkpointed(sg.cluster_gmm(scaled).assignments.select("user_id", "cluster_id", "scaled", "membership"))
    scores = checkpointed(sg.soft_persona_scores(assigned, sg.name_personas(sg.cluster_profile(assigned))))
    table = SnapshotTable(spark, f"{new_workspace(spark, 'soft_personas')}/feature_store")
    found = scores.select("user_id", sg.persona_json(F.col("scores")).alias("_json"))
    table.publish(features.join(found, "user_id", "left").withColumn(
        "soft_persona_scores", F.coalesce("_json", "soft_persona_scores")).select(*features.columns), note="soft persona scores")
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in sg.PERSONAS]).alias("persona_label"), F.col("scores").alias("score"))
    return scores.select("user_id", F.inline(pairs)).toDF("user_id", "persona_label", "score")


BACKTEST_DAYS = (_dt.date(2025, 12, 1), *(_dt.date(2026, month, 1) for month in range(1, 6)))


def churn_backtest(spark: SparkSession, root: str, days=BACKTEST_DAYS) -> DataFrame:
    """The churn score replayed at past dates, against who canceled within the next 30 days; one row per date."""
    t = Tables(spark, root)
    subscriptions = checkpointed(ld.merge_subscription_updates(t.subscriptions, t.subscription_updates))
    rest = {name: t[name].limit(0) for name in ("subscriptions", "newsletter", "social_events", "affiliate_clicks", "demographics")}

    def replay(day: _dt.date) -> tuple:
        # The score depends on visits and billing alone, so the other sources stay unread.
        features = checkpointed(fe.feature_store_as_of(t.users, t.web_events, as_of=day, **rest))
        return day, *sc.churn_backtest(features, sc.billing_before(subscriptions, day, config.AS_OF)).first()

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(replay, days))
    return spark.createDataFrame(rows, "as_of DATE, subscribers BIGINT, canceled BIGINT, canceled_mean_score DOUBLE, "
                                       "kept_mean_score DOUBLE, auc DOUBLE")


def stored_model(features: DataFrame) -> mr.PersonaModel:
    """The model behind the clustering that a stored feature table holds."""
    clusters = features.filter(F.col("cluster_id").isNotNull()).select("user_id", "cluster_id")
    return mr.persona_model(checkpointed(sg.feature_matrix(features)), clusters)


def infer_personas(spark: SparkSession, root: str) -> DataFrame:
    """Persona and propensities of every reader this week, by last week's stored model."""
    return mr.infer_personas(checkpointed(current_features(spark, root)), stored_model(stored_features(spark, root)))


def record_model_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Measure the stored clustering and add it, with its model, to the runs kept in ``folder`` (by default a new one)."""
    features = stored_features(spark, root)
    found = checkpointed(mr.describe_run(checkpointed(stored_assignment(features))))
    folder = folder or new_workspace(spark, "model_runs")
    # Each run is a version of its own in both tables; the model comes first, so a listed run can always be restored.
    SnapshotTable(spark, f"{folder}/models").publish(stored_model(features).to_table(spark).coalesce(1))
    SnapshotTable(spark, f"{folder}/runs").publish(found.coalesce(1))
    return found


def restore_model(spark: SparkSession, folder: str, run: int | None = None) -> mr.PersonaModel:
    """The model of a run that :func:`record_model_run` kept in ``folder``: the last one, or by its number from 1 on."""
    return mr.PersonaModel.from_table(SnapshotTable(spark, f"{folder}/models").read(seq=run))
