"""Clustering runs that outlast the week they were fitted in: what they found, and how to score readers with them again.

A :class:`PersonaModel` is all that scoring needs: a few numbers per feature and cluster. It is stored as a table of one
row, beside the run's measurements, so an earlier run can be restored without fitting anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators import scoring as sc
from readerscope.operators import segmentation as sg
from readerscope.operators.features import cold_start_label

MODEL = ("means ARRAY<DOUBLE>, sds ARRAY<DOUBLE>, clusters ARRAY<STRUCT<cluster_id: INT, persona_label: STRING, centroid: ARRAY<DOUBLE>>>, "
         "distances MAP<STRING, STRUCT<mean: DOUBLE, sd: DOUBLE>>")
SCORES = ("subscription_propensity_score", "churn_propensity_score", "commerce_propensity_score")


@dataclass(frozen=True)
class PersonaModel:
    """Scaling statistics, named centroids, and mean and deviation of the distances to the personas that scores use."""

    means: list[float]
    sds: list[float]
    centroids: list[tuple[int, str, list[float]]]
    distances: dict[str, tuple[float, float]]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.means, self.sds, self.centroids, self.distances)], MODEL)

    @staticmethod
    def from_table(table: DataFrame) -> PersonaModel:
        row = table.first()
        return PersonaModel(list(row["means"]), list(row["sds"]),
                            [(c["cluster_id"], c["persona_label"], list(c["centroid"])) for c in row["clusters"]],
                            {label: (d["mean"], d["sd"]) for label, d in row["distances"].items()})


def persona_model(matrix: DataFrame, clusters: DataFrame) -> PersonaModel:
    """The model behind a clustering: ``matrix`` (user_id, features) of all eligible users and their ``clusters`` (user_id, cluster_id)."""
    scaled, (means, sds) = sg.standardize(matrix)
    profile = sg.cluster_profile(clusters.join(scaled, "user_id"))
    centroids = sorted(sg.named_centroids(profile, sg.name_personas(profile)))
    distances = {}
    if centroids:
        found = sg.centroid_distances(scaled, centroids)
        for label in ("subscription_focused", "high_value_shopper"):
            if known := sc.moments(found, f"dist_{label}"):
                distances[label] = known
    return PersonaModel(means, sds, centroids, distances)


def infer_personas(features: DataFrame, model: PersonaModel, min_sessions: int = config.MIN_SESSIONS_FOR_CLUSTERING) -> DataFrame:
    """Persona, cluster and three propensities for every row of a feature table, by a model that stays as it is.

    A reader's result depends on no other reader. Those with too few sessions, and all if the model has no clusters,
    get the persona of the cold-start rules and no scores.
    """
    none = [F.lit(None).cast("double").alias(c) for c in SCORES]
    cold = features.select("user_id", cold_start_label().alias("persona_label"), F.lit(None).cast("smallint").alias("cluster_id"),
                           *none, F.lit(True).alias("is_cold_start"), "total_sessions")
    if not model.centroids:
        return cold.drop("total_sessions")
    scaled = sg.apply_scaling(sg.feature_matrix(features, min_sessions), model.means, model.sds)
    distances = sg.centroid_distances(scaled, model.centroids)
    scored = distances.select("user_id", F.col("nearest_label").alias("persona_label"), F.col("nearest_cluster_id").alias("cluster_id"))
    for name, spec in zip(SCORES, (config.SUBSCRIPTION_PROPENSITY, config.CHURN_PROPENSITY, config.COMMERCE_PROPENSITY), strict=True):
        scored = scored.join(sc.propensity(scaled, spec, distances, model.distances).withColumnRenamed("score", name), "user_id")
    few = F.coalesce(F.col("total_sessions") < min_sessions, F.lit(True))
    return cold.filter(few).drop("total_sessions").unionByName(scored.withColumn("is_cold_start", F.lit(False)))


def describe_run(assigned: DataFrame) -> DataFrame:
    """(metric, subject, value) of a clustering (user_id, cluster_id, scaled): size, silhouette, persona shares, feature importance.

    A feature's importance is the part of its variance over the readers that lies between clusters.
    """
    spark, n = assigned.sparkSession, len(schemas.MODEL_FEATURES)
    profile = sg.cluster_profile(assigned)
    clusters = profile.join(sg.name_personas(profile), "cluster_id").select("size", "centroid", "persona_label").collect()
    readers = sum(c["size"] for c in clusters)
    silhouette = sg.silhouette_score(assigned).first()["silhouette"]
    rows = [("readers", "all", float(readers)), ("clusters", "all", float(len(clusters))), ("silhouette", "all", silhouette)]
    for label in sorted({c["persona_label"] for c in clusters}):
        rows.append(("persona_share", label, sum(c["size"] for c in clusters if c["persona_label"] == label) / readers))
    spread = assigned.agg(*[f(F.col("scaled")[j]).alias(f"{f.__name__}{j}") for j in range(n) for f in (F.var_pop, F.min, F.max)]).first()
    for j, feature in enumerate(schemas.MODEL_FEATURES):
        importance = 0.0
        if readers and spread[f"min{j}"] != spread[f"max{j}"]:
            mean = sum(c["size"] * c["centroid"][j] for c in clusters) / readers
            between = sum(c["size"] * (c["centroid"][j] - mean) ** 2 for c in clusters) / readers
            importance = min(1.0, between / spread[f"var_pop{j}"])
        rows.append(("feature_importance", feature, importance))
    return spark.createDataFrame(rows, "metric STRING, subject STRING, value DOUBLE")
