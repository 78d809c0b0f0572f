"""The weekly runs: segmentation of the feature table, and the full refresh end to end.

Order of the full run: load every source, grow the identity bridge and stitch
anonymous events, build and validate features, segment and score, gate, write
back, and export the persona cache. Each stage writes a snapshot under one run
folder; every table that changes is switched in a single catalog commit at the
end, and only if the gates passed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators import features as fe
from readerscope.operators import identity as idn
from readerscope.operators import loads as ld
from readerscope.operators import personas as ps
from readerscope.operators import quality as qa
from readerscope.operators import scoring as sc
from readerscope.operators import segmentation as sg
from readerscope.plans.loading import ingest_export
from readerscope.plans.models import previous_choice, previous_cluster_score
from readerscope.sources import SnapshotCatalog, Tables, checkpointed, new_workspace

SEGMENT_COLUMNS = ("user_id", *schemas.MODEL_OUTPUTS)


def segment(features: DataFrame, previous_score: float | None, algorithms=("kmeans", "bisecting_kmeans", "gmm"),
            k_values=config.K_RANGE, sample_size: int = config.SILHOUETTE_SAMPLE,
            as_of=config.AS_OF) -> tuple[DataFrame, DataFrame]:
    """Cluster, name, label, score and gate one feature table.

    Returns (feature table with the ten model columns set, gate rows). Users
    below the session threshold get cold-start labels and null model columns. Soft persona scores come from
    a Gaussian mixture with as many clusters as the chosen run.
    """
    spark = features.sparkSession
    matrix = sg.feature_matrix(features)
    scaled, _ = sg.standardize(matrix)
    scaled = checkpointed(scaled)
    sweep = sg.select_model(scaled, algorithms, k_values, config.SEED, sample_size=sample_size)
    best = sweep.filter("selected").collect()[0]
    run = sg.fit(best["algorithm"], scaled, best["k"], config.SEED)
    assigned = checkpointed(run.assignments.select("user_id", "cluster_id", "scaled"))
    mixture = run if run.algorithm == "gmm" else sg.cluster_gmm(scaled, best["k"])
    members = checkpointed(mixture.assignments.select("user_id", "cluster_id", "scaled", "membership"))
    soft = sg.soft_persona_scores(members, sg.name_personas(sg.cluster_profile(members))).select(
        "user_id", sg.persona_json(F.col("scores")).alias("soft_persona_scores"))
    profile = sg.cluster_profile(assigned)
    names = sg.name_personas(profile)
    centroids = sg.named_centroids(profile, names)
    distances = sg.centroid_distances(scaled, centroids)
    sub = sc.subscription_propensity(scaled, distances).withColumnRenamed("score", "sub")
    churn = sc.churn_propensity(scaled).withColumnRenamed("score", "churn")
    com = sc.commerce_propensity(scaled, distances).withColumnRenamed("score", "com")
    sil = sg.silhouette_score(assigned, sample_size).collect()[0]["silhouette"]
    sizes = [r["n"] for r in assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()]
    gate = sc.model_gate(sil, previous_score, sizes, spark)
    top = {int(r["cluster_id"]): json.dumps(list(r["top_features"])) for r in profile.collect()}
    top_json = F.lit(None).cast("string")
    for cid, text in top.items():
        top_json = F.when(F.col("cluster_id") == cid, F.lit(text)).otherwise(top_json)
    labels = assigned.select("user_id", "cluster_id").join(F.broadcast(names), "cluster_id")
    clustered = (labels.join(sub, "user_id").join(churn, "user_id").join(com, "user_id").join(soft, "user_id")
                 .select("user_id", "persona_label", F.col("cluster_id").cast("smallint").alias("cluster_id"),
                         F.lit(best["algorithm"]).alias("algorithm_used"),
                         F.lit(sil).cast("decimal(6,4)").alias("cluster_score"),
                         fe.as_of_timestamp(as_of).alias("last_updated"),
                         F.round("sub", 4).cast("decimal(6,4)").alias("subscription_propensity_score"),
                         F.round("churn", 4).cast("decimal(6,4)").alias("churn_propensity_score"),
                         F.round("com", 4).cast("decimal(6,4)").alias("commerce_propensity_score"),
                         "soft_persona_scores",
                         top_json.alias("cluster_top_features")))
    cold = ps.cold_start_persona(features).select("user_id", F.col("persona_label").alias("_cold"))
    base = features.drop(*schemas.MODEL_OUTPUTS)
    j = base.join(clustered, "user_id", "left").join(cold, "user_id", "left")
    out = j.select(*[F.coalesce(F.col("persona_label"), F.col("_cold")).alias(c) if c == "persona_label"
                     else F.col(c) for c in schemas.columns("feature_store")])
    return out, gate


def segment_readers(spark: SparkSession, root: str) -> DataFrame:
    """Weekly segmentation of the stored feature table; write-back only when the gate passes."""
    features = Tables(spark, root).feature_store
    scored, gate = segment(features, previous_cluster_score(features))
    catalog = SnapshotCatalog(spark, f"{new_workspace(spark, 'segment_readers')}/catalog")
    staged = catalog.stage("feature_store", scored)
    if qa.gate_passed(gate):
        catalog.commit({"feature_store": staged}, note="segmentation")
    return spark.read.parquet(staged).select(*SEGMENT_COLUMNS)


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The weekly run end to end; returns one row per stage with its outcome and row count."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "weekly_refresh")
    catalog = SnapshotCatalog(spark, f"{ws}/catalog")
    log: list[tuple[str, str, int | None]] = []
    users = t.users

    for table, part in (("web_events", "event_date"), ("social_events", None), ("affiliate_clicks", None)):
        report = ingest_export(spark, t[table], users, table, f"{ws}/tables/{table}", f"{ws}/quarantine/{table}",
                               part)
        log.append((f"ingest {table}", f"appended; {report.quarantined} quarantined", report.appended))
    loaded = {name: spark.read.schema(schemas.SCHEMAS[name]).parquet(f"{ws}/tables/{name}")
              .select(*schemas.columns(name)) for name in ("web_events", "social_events", "affiliate_clicks")}

    newsletter, rej = ld.refresh_newsletter(t.newsletter, users)
    ld.quarantine(rej, f"{ws}/quarantine/newsletter", "record_id")
    demographics, rej = ld.refresh_demographics(t.demographics, users)
    ld.quarantine(rej, f"{ws}/quarantine/demographics", "demo_id")
    subscriptions = ld.merge_subscription_updates(t.subscriptions, t.subscription_updates)
    push, rej = ld.upsert_push_subscribers(t.push_subscribers, users)
    ld.quarantine(rej, f"{ws}/quarantine/push_subscribers", "subscriber_id")
    staged = {
        "newsletter": catalog.stage("newsletter", newsletter),
        "demographics": catalog.stage("demographics", demographics),
        "subscriptions": catalog.stage("subscriptions", subscriptions),
        "push_subscribers": catalog.stage("push_subscribers", push),
    }
    for name in staged:
        log.append((f"refresh {name}", "staged", spark.read.parquet(staged[name]).count()))

    bridge = idn.build_identity_bridge(t.identity_bridge, loaded["web_events"])
    staged["identity_bridge"] = catalog.stage("identity_bridge", bridge)
    bridge = spark.read.parquet(staged["identity_bridge"])
    log.append(("identity bridge", "staged", bridge.count()))
    stitched = idn.stitch_web_events(loaded["web_events"].select(*fe.STITCH_COLUMNS), bridge).drop("stitched")

    src = {name: spark.read.parquet(path) for name, path in staged.items()}
    built = fe.build_feature_store(users, stitched, src["subscriptions"], src["newsletter"],
                                   loaded["social_events"], loaded["affiliate_clicks"], src["demographics"])
    features_path = catalog.stage("feature_store_build", built)
    features = spark.read.parquet(features_path)
    checks = qa.validate_feature_store(features, {"users": users, "identity_bridge": bridge,
                                                  "subscriptions": src["subscriptions"],
                                                  "newsletter": src["newsletter"],
                                                  "push_subscribers": src["push_subscribers"],
                                                  "demographics": src["demographics"]})
    valid = qa.gate_passed(checks)
    log.append(("validate features", "passed" if valid else "failed", features.count()))

    algorithm, k = previous_choice(t.feature_store)
    scored, gate = segment(features, previous_cluster_score(t.feature_store), algorithms=(algorithm,), k_values=(k,))
    staged["feature_store"] = catalog.stage("feature_store", scored)
    model_ok = qa.gate_passed(gate)
    log.append(("segment and score", "passed" if model_ok else "failed",
                spark.read.parquet(staged["feature_store"]).count()))

    if valid and model_ok:
        cache = ps.persona_export(spark.read.parquet(staged["feature_store"]))
        cache_path = f"{ws}/persona_cache"
        cache.write.mode("errorifexists").json(cache_path)
        log.append(("persona export", "written", spark.read.json(cache_path).count()))
    else:
        log.append(("persona export", "held back by a failed gate", 0))

    if valid and model_ok:
        catalog.commit(staged, note="weekly refresh")
        log.append(("publish", "committed", len(staged)))
    else:
        catalog.commit({k: v for k, v in staged.items() if k != "feature_store"}, note="sources only")
        log.append(("publish", "sources only; features held back by a failed gate", len(staged) - 1))
    return spark.createDataFrame([(i + 1, s, o, r) for i, (s, o, r) in enumerate(log)],
                                 "step INT, stage STRING, outcome STRING, rows BIGINT")
