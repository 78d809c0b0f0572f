"""Reader segmentation: model matrix, scaling, clustering, quality scores and persona naming.

Fits use MLlib (k-means, bisecting k-means, Gaussian mixture, PCA); everything
around them is DataFrame code. Per-cluster statistics (centroids, sizes,
contingency tables) have one row per cluster or cluster pair, so they are the
only things collected to the driver, and the only things broadcast back.

The silhouette needs, for each sampled user, the mean distance to every member
of every cluster. It runs as a partition-wise pass: the sample (at most 50,000
vectors, a fixed bound) is broadcast, each task sums distances from the sample
to its own rows per cluster with NumPy, and Spark adds the partial sums. No pair
of users is ever materialised as a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators.graph import connected_components
from readerscope.operators.sampling import hash_rank
from readerscope.sources.snapshots import checkpointed

FEATURE_INDEX = {name: i for i, name in enumerate(schemas.MODEL_FEATURES)}

#: All personas that a cluster can be named after.
PERSONAS = (*(label for label, _, _ in config.PERSONA_RULES), config.DEFAULT_PERSONA)

#: A center that moves less than this has settled. Executors add up the same members in a different order in each pass, so the
#: last digits never come to rest; one user who changes cluster moves a center by far more.
SETTLED = 1e-9


# Matrix and scaling ----------------------------------------------------------------------------

def feature_matrix(features: DataFrame, min_sessions: int = config.MIN_SESSIONS_FOR_CLUSTERING) -> DataFrame:
    """The 46 model features of users with enough sessions, as one array of doubles each.

    Booleans become 1.0 or 0.0, decimals their exact value; session, pageview,
    affiliate-click and comment counts are compressed with ``ln(1 + x)``.
    """
    types = dict(features.dtypes)
    values = []
    for name in schemas.MODEL_FEATURES:
        c = F.col(name)
        c = c.cast("int").cast("double") if types[name] == "boolean" else c.cast("double")
        if name in schemas.LOG_FEATURES:
            c = F.log1p(c)
        values.append(c)
    return (features.filter(F.col("total_sessions") >= min_sessions)
            .select("user_id", F.array(*values).alias("features")))


def scaling_stats(matrix: DataFrame, col: str = "features") -> tuple[list[float], list[float]]:
    """Mean and population deviation of each position (one aggregate, 2 × 46 numbers)."""
    n = len(schemas.MODEL_FEATURES)
    row = matrix.agg(*[F.avg(F.col(col)[j]).alias(f"m{j}") for j in range(n)],
                     *[F.stddev_pop(F.col(col)[j]).alias(f"s{j}") for j in range(n)]).collect()[0]
    means = [float(row[f"m{j}"]) if row[f"m{j}"] is not None else 0.0 for j in range(n)]
    sds = [float(row[f"s{j}"]) if row[f"s{j}"] is not None else 0.0 for j in range(n)]
    return means, sds


def stats_frame(spark: SparkSession, means: Sequence[float], sds: Sequence[float]) -> DataFrame:
    """The scaling statistics as a table: position, feature, mean, deviation."""
    rows = [(j, name, float(means[j]), float(sds[j])) for j, name in enumerate(schemas.MODEL_FEATURES)]
    return spark.createDataFrame(rows, "position INT, feature STRING, mean DOUBLE, sd DOUBLE")


def apply_scaling(matrix: DataFrame, means: Sequence[float], sds: Sequence[float],
                  col: str = "features", out: str = "scaled") -> DataFrame:
    """Z-score each position with the given statistics; a constant position becomes 0."""
    m = F.array(*[F.lit(float(x)) for x in means])
    s = F.array(*[F.lit(float(x)) for x in sds])
    scaled = F.transform(F.col(col), lambda x, i: F.when(s[i] == 0, F.lit(0.0)).otherwise((x - m[i]) / s[i]))
    return matrix.select("user_id", scaled.alias(out))


def standardize(matrix: DataFrame, stats: tuple[Sequence[float], Sequence[float]] | None = None
                ) -> tuple[DataFrame, tuple[list[float], list[float]]]:
    """Z-scored vectors and the statistics used, so new rows can be scaled the same way."""
    means, sds = stats if stats is not None else scaling_stats(matrix)
    return apply_scaling(matrix, means, sds), (list(means), list(sds))


def scaled_features(features: DataFrame) -> DataFrame:
    """Standardised model vectors (``user_id``, ``scaled``) of a feature table's eligible users."""
    return standardize(feature_matrix(features))[0]


# Distances and assignment ----------------------------------------------------------------------

def euclidean(col: Column, center: Sequence[float]) -> Column:
    """Euclidean distance between an array column and a fixed vector."""
    c = F.array(*[F.lit(float(x)) for x in center])
    sq = F.zip_with(col, c, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def distance_array(col: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Euclidean distances from an array column to each of ``centers``, as one array."""
    matrix = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    return F.transform(matrix, lambda c: F.sqrt(F.aggregate(F.zip_with(col, c, lambda a, b: (a - b) * (a - b)),
                                                            F.lit(0.0), lambda acc, x: acc + x)))


def nearest(col: Column, centers: Sequence[Sequence[float]], ids: Sequence[int]) -> tuple[Column, Column]:
    """(id of the nearest center, distance to it); ties go to the smaller id."""
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    dists = distance_array(col, [centers[i] for i in order])
    best = F.array_min(dists)
    position = F.array_position(dists, best)
    label = F.element_at(F.array(*[F.lit(int(ids[i])) for i in order]), position.cast("int"))
    return label, best


def _vectors(scaled: DataFrame, col: str = "scaled") -> DataFrame:
    return scaled.select("user_id", col, array_to_vector(F.col(col)).alias("v"))


def _size_order(assigned: DataFrame, raw: str) -> dict[int, int]:
    """Map raw cluster labels to 0..k−1 by size descending, ties by smallest member id."""
    rows = assigned.groupBy(raw).agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first")).collect()
    ordered = sorted(rows, key=lambda r: (-r["n"], r["first"]))
    return {int(r[raw]): i for i, r in enumerate(ordered)}


def _relabel(col: Column, mapping: dict[int, int]) -> Column:
    expr = F.lit(None).cast("int")
    for raw, new in mapping.items():
        expr = F.when(col == raw, F.lit(new)).otherwise(expr)
    return expr


class ClusterRun:
    """One clustering: per-user assignment plus the run's metadata.

    ``label(rows, column)`` adds the cluster id to any rows with ``scaled`` vectors, so several runs can share a table.
    """

    def __init__(self, algorithm: str, k: int, seed: int, assignments: DataFrame,
                 centers: list[list[float]] | None = None, cost: float | None = None,
                 label: Callable[[DataFrame, str], DataFrame] | None = None):
        self.algorithm = algorithm
        self.k = k
        self.seed = seed
        self.assignments = assignments
        self.centers = centers
        self.cost = cost
        self.label = label

    def info(self) -> dict:
        return {"algorithm": self.algorithm, "k": self.k, "seed": self.seed, "cost": self.cost}


def _finish(algorithm: str, k: int, seed: int, scaled: DataFrame, centers_raw: list[list[float]],
            raw_assign: DataFrame, cost: float | None) -> ClusterRun:
    mapping = _size_order(raw_assign, "raw")
    centers = [None] * len(mapping)
    for raw, new in mapping.items():
        centers[new] = list(centers_raw[raw])
    label, dist = nearest(F.col("scaled"), centers, list(range(len(centers))))
    out = scaled.select("user_id", "scaled", label.alias("cluster_id"), dist.alias("distance"))
    return ClusterRun(algorithm, k, seed, out, centers, cost, lambda rows, column: rows.withColumn(column, label))


def cluster_kmeans(scaled: DataFrame, k: int = config.DEFAULT_K, seed: int = config.SEED, n_init: int = 3,
                   max_iter: int = 20, exact: bool = True, most_iter: int = 10_000) -> ClusterRun:
    """K-means, best of ``n_init`` seeded starts by total within-cluster squared distance.

    Starts run with MLlib's default tolerance. With ``exact``, the winning seed
    is fitted again from the same initialisation down to a fixed point
    (no center moves by more than ``SETTLED``), so every centroid is the mean of its members and every user
    sits with its nearest centroid. Cluster ids run 0..k−1 by size descending,
    ties by smallest member id. A fit that has no fixed point after ``most_iter``
    passes is an error.
    """
    v = _vectors(scaled)

    def run(start_seed: int, iterations: int, tol: float):
        km = KMeans(k=k, seed=start_seed, maxIter=iterations, tol=tol, featuresCol="v", predictionCol="raw",
                    initMode="k-means||")
        return km.fit(v)

    starts = [(seed + i, run(seed + i, max_iter, 1e-4)) for i in range(n_init)]
    best_seed, model = min(starts, key=lambda s: float(s[1].summary.trainingCost))
    if exact:
        model = run(best_seed, most_iter, SETTLED)
        if model.summary.numIter >= most_iter:
            raise RuntimeError(f"k-means with k = {k} has not converged after {most_iter} passes")
    raw = model.transform(v).select("user_id", "raw")
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return _finish("kmeans", k, seed, scaled, centers, raw, float(model.summary.trainingCost))


def cluster_bisecting(scaled: DataFrame, k: int = config.DEFAULT_K, seed: int = config.SEED,
                      max_iter: int = 20) -> ClusterRun:
    """Bisecting k-means (divisive; it may return fewer than ``k`` clusters)."""
    v = _vectors(scaled)
    model = BisectingKMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="v", predictionCol="raw").fit(v)
    pred = model.transform(v).select("user_id", "scaled", "raw")
    raw_centers = [list(map(float, c)) for c in model.clusterCenters()]
    mapping = _size_order(pred, "raw")
    centers = [None] * len(mapping)
    for raw, new in mapping.items():
        centers[new] = raw_centers[raw]
    own = F.lit(None).cast("double")
    for raw in mapping:
        own = F.when(F.col("raw") == raw, euclidean(F.col("scaled"), raw_centers[raw])).otherwise(own)
    out = pred.select("user_id", "scaled", _relabel(F.col("raw"), mapping).alias("cluster_id"), own.alias("distance"))

    def add_label(rows: DataFrame, column: str) -> DataFrame:
        found = model.transform(rows.withColumn("v", array_to_vector("scaled")))
        return found.select(*rows.columns, _relabel(F.col("raw"), mapping).alias(column))

    return ClusterRun("bisecting_kmeans", k, seed, out, centers, float(model.summary.trainingCost), add_label)


def principal_components(scaled: DataFrame, components: int = 10) -> PCAModel:
    """The projection of scaled vectors (``v``) onto their leading principal components (``p``)."""
    return PCA(k=min(components, len(schemas.MODEL_FEATURES)), inputCol="v", outputCol="p").fit(_vectors(scaled))


def cluster_gmm(scaled: DataFrame, k: int = config.DEFAULT_K, seed: int = config.SEED, components: int = 10,
                max_iter: int = 100, pca: PCAModel | None = None) -> ClusterRun:
    """Gaussian mixture on a PCA projection, with soft memberships per user.

    The feature covariance is singular (two features are copies, one is a linear
    mix), so the mixture is fitted on the leading principal components.
    ``assignments`` carries ``membership`` (probabilities in cluster-id order)
    and ``soft_persona_scores`` (the same as JSON). Fits over the same vectors can share one projection, ``pca``.
    """
    pca = pca or principal_components(scaled, components)
    projected = pca.transform(_vectors(scaled))
    gm = GaussianMixture(k=k, seed=seed, maxIter=max_iter, featuresCol="p", predictionCol="raw",
                         probabilityCol="prob").fit(projected)
    pred = gm.transform(projected).select("user_id", "scaled", "raw", vector_to_array("prob").alias("prob"))
    mapping = _size_order(pred, "raw")
    inverse = [raw for raw, _ in sorted(mapping.items(), key=lambda kv: kv[1])]
    membership = F.array(*[F.col("prob")[raw] for raw in inverse])
    out = pred.select("user_id", "scaled", _relabel(F.col("raw"), mapping).alias("cluster_id"),
                      membership.alias("membership"))
    soft = F.to_json(F.map_from_arrays(F.transform(F.sequence(F.lit(0), F.lit(len(inverse) - 1)),
                                                   lambda i: i.cast("string")),
                                       F.transform("membership", lambda p: F.round(p, 4))))
    out = out.withColumn("soft_persona_scores", soft)

    def add_label(rows: DataFrame, column: str) -> DataFrame:
        found = gm.transform(pca.transform(rows.withColumn("v", array_to_vector("scaled"))))
        return found.select(*rows.columns, _relabel(F.col("raw"), mapping).alias(column))

    return ClusterRun("gmm", k, seed, out, None, None, add_label)


def soft_persona_scores(memberships: DataFrame, names: DataFrame) -> DataFrame:
    """(user_id, scores): how much of each user's membership falls to each persona, in the order of ``PERSONAS``.

    ``memberships`` has the cluster probabilities of a mixture (``user_id``, ``membership``), ``names`` the persona of
    each cluster. A persona that no cluster has scores 0.
    """
    label = {int(r["cluster_id"]): r["persona_label"] for r in names.collect()}  # one row per cluster
    sums = [sum((F.col("membership")[c] for c, found in sorted(label.items()) if found == persona), F.lit(0.0)) for persona in PERSONAS]
    return memberships.select("user_id", F.array(*[F.least(s, F.lit(1.0)) for s in sums]).alias("scores"))


def persona_json(scores: Column) -> Column:
    """The scores of all personas as one JSON object, rounded to six decimals."""
    return F.to_json(F.map_from_arrays(F.array(*[F.lit(p) for p in PERSONAS]), F.transform(scores, lambda s: F.round(s, 6))))


# Quality of a clustering -----------------------------------------------------------------------

def silhouette_score(assigned: DataFrame, sample_size: int = config.SILHOUETTE_SAMPLE,
                     seed: int = config.SEED) -> DataFrame:
    """Mean Euclidean silhouette over a seeded uniform sample of at most ``sample_size`` users.

    ``assigned`` holds ``user_id``, ``cluster_id`` and ``scaled``. Distances are
    measured to the full clusters; a user alone in its cluster scores 0.
    Returns one row (``silhouette``, ``sample_size``).
    """
    return silhouettes(assigned, ["cluster_id"], sample_size, seed).select("silhouette", "sample_size")


def silhouettes(assigned: DataFrame, runs: Sequence[str], sample_size: int = config.SILHOUETTE_SAMPLE,
                seed: int = config.SEED) -> DataFrame:
    """Silhouettes of several clusterings of the same users, one row per run (``run``, ``silhouette``, ``sample_size``).

    ``runs`` names the columns of ``assigned`` that hold their cluster ids; ``run`` is the place in that list. All runs
    share one sample and one pass over its distances to all users.
    """
    spark = assigned.sparkSession
    # Kept once, as the passes below read it several times.
    base = checkpointed(assigned.select("user_id", F.array(*[F.col(r).cast("int") for r in runs]).alias("clusters"), "scaled"))
    m = min(base.count(), sample_size)
    if m == 0:
        return spark.createDataFrame([(i, None, 0) for i in range(len(runs))], "run INT, silhouette DOUBLE, sample_size BIGINT")
    picked = checkpointed(hash_rank(base, ["user_id"], seed).filter(F.col("_rank") < m)
                          .select(F.col("_rank").cast("int").alias("sample_idx"), "clusters", "scaled"))
    # As Arrow, since a Python object for each number would take many times the room.
    columns = picked.select("sample_idx", "scaled").orderBy("sample_idx").toArrow()
    vectors = columns["scaled"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(m, -1)
    own = picked.select("sample_idx", F.posexplode("clusters").alias("run", "own_cluster"))
    sizes = (base.select(F.posexplode("clusters").alias("run", "cluster_id"))
             .groupBy("run", "cluster_id").agg(F.count(F.lit(1)).alias("size")))
    bc = spark.sparkContext.broadcast(vectors)
    chunk_cells = 4_000_000  # distances held at once: 32 MB a block

    def partial(batches):
        # Runs on executors; self-contained so only NumPy and pandas are needed there.
        sample = bc.value
        s2 = (sample * sample).sum(axis=1)
        rows = sample.shape[0]
        chunk = max(1, chunk_cells // max(rows, 1))
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["scaled"].to_numpy()).astype(np.float64)
            c = np.stack(pdf["clusters"].to_numpy())
            for start in range(0, len(x), chunk):
                xc, cc = x[start:start + chunk], c[start:start + chunk]
                norms = (xc * xc).sum(axis=1)[:, None] + s2[None, :]
                d2 = norms - 2.0 * xc @ sample.T
                # The Gram form loses precision for near-coincident pairs; recompute those directly.
                close_r, close_c = np.nonzero(d2 < 1e-6 * (norms + 1e-300))
                if len(close_r):
                    diff = xc[close_r] - sample[close_c]
                    d2[close_r, close_c] = (diff * diff).sum(axis=1)
                d = np.sqrt(np.maximum(d2, 0.0))
                for run in range(cc.shape[1]):
                    for label in np.unique(cc[:, run]):
                        part = d[cc[:, run] == label].sum(axis=0)
                        key = run, int(label)
                        acc[key] = acc[key] + part if key in acc else part
        for (run, label), sums in acc.items():
            yield pd.DataFrame({"run": np.full(rows, run, dtype=np.int32), "sample_idx": np.arange(rows, dtype=np.int32),
                                "cluster_id": np.full(rows, label, dtype=np.int32), "dist_sum": sums})

    sums = (base.select("clusters", "scaled")
            .mapInPandas(partial, "run INT, sample_idx INT, cluster_id INT, dist_sum DOUBLE")
            .groupBy("run", "sample_idx", "cluster_id").agg(F.sum("dist_sum").alias("dist_sum")))
    j = sums.join(F.broadcast(sizes), ["run", "cluster_id"]).join(own, ["run", "sample_idx"])
    is_own = F.col("cluster_id") == F.col("own_cluster")
    per = j.groupBy("run", "sample_idx").agg(
        F.max(F.when(is_own, F.col("size"))).alias("own_size"),
        F.max(F.when(is_own, F.try_divide(F.col("dist_sum"), F.col("size") - 1))).alias("a"),
        F.min(F.when(~is_own, F.try_divide(F.col("dist_sum"), F.col("size")))).alias("b"))
    s = (F.when((F.col("own_size") <= 1) | F.col("b").isNull(), F.lit(0.0))
         .otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest(F.col("a"), F.col("b")))))
    result = per.groupBy("run").agg(F.avg(F.coalesce(s, F.lit(0.0))).alias("silhouette"))
    return result.select("run", "silhouette", F.lit(m).cast("bigint").alias("sample_size"))


def contingency(a: DataFrame, b: DataFrame) -> list[tuple[int, int, int]]:
    """Counts of users per (label in run a, label in run b); k × k rows at most."""
    j = a.select("user_id", F.col("cluster_id").alias("la")).join(
        b.select("user_id", F.col("cluster_id").alias("lb")), "user_id")
    return [(r["la"], r["lb"], r["n"]) for r in j.groupBy("la", "lb").agg(F.count(F.lit(1)).alias("n")).collect()]


def adjusted_rand_index(table: Iterable[tuple[int, int, int]]) -> float:
    """Adjusted Rand index (Hubert and Arabie, 1985) from a contingency table."""
    table = list(table)
    n = sum(c for _, _, c in table)
    rows: dict = {}
    cols: dict = {}
    for a, b, c in table:
        rows[a] = rows.get(a, 0) + c
        cols[b] = cols.get(b, 0) + c
    index = sum(math.comb(c, 2) for _, _, c in table)
    sum_a = sum(math.comb(c, 2) for c in rows.values())
    sum_b = sum(math.comb(c, 2) for c in cols.values())
    total = math.comb(n, 2)
    if total == 0:
        return 1.0
    expected = sum_a * sum_b / total
    maximum = 0.5 * (sum_a + sum_b)
    if maximum == expected:
        return 1.0
    return (index - expected) / (maximum - expected)


def cluster_stability(scaled: DataFrame, k: int = config.DEFAULT_K, seeds: Sequence[int] = (42, 43, 44),
                      algorithm: str = "kmeans", threshold: float = config.MIN_STABILITY) -> DataFrame:
    """Mean pairwise adjusted Rand index of runs with different seeds, against ``threshold``."""
    runs = [fit(algorithm, scaled, k, s, n_init=1) for s in seeds]
    rows = []
    scores = []
    for i in range(len(runs)):
        for j in range(i + 1, len(runs)):
            ari = adjusted_rand_index(contingency(runs[i].assignments, runs[j].assignments))
            scores.append(ari)
            rows.append((f"seed {seeds[i]} vs seed {seeds[j]}", float(ari), float(threshold), ari >= threshold))
    mean = float(np.mean(scores)) if scores else 1.0
    rows.append(("mean", mean, float(threshold), mean >= threshold))
    return scaled.sparkSession.createDataFrame(
        rows, "comparison STRING, adjusted_rand_index DOUBLE, threshold DOUBLE, passed BOOLEAN")


def fit(algorithm: str, scaled: DataFrame, k: int, seed: int = config.SEED, n_init: int = 3,
        exact: bool = True, pca: PCAModel | None = None) -> ClusterRun:
    """Fit one of the supported algorithms; ``pca`` is the projection for a mixture, if there is one already."""
    if algorithm == "kmeans":
        return cluster_kmeans(scaled, k, seed, n_init=n_init, exact=exact)
    if algorithm == "bisecting_kmeans":
        return cluster_bisecting(scaled, k, seed)
    if algorithm == "gmm":
        return cluster_gmm(scaled, k, seed, max_iter=100 if exact else 20, pca=pca)
    raise ValueError(f"unknown algorithm {algorithm!r}")


# Profiles and naming ---------------------------------------------------------------------------

def cluster_profile(assigned: DataFrame, top: int = config.TOP_FEATURES) -> DataFrame:
    """Per cluster: size, centroid (46 mean scaled values) and its ``top`` strongest features."""
    n = len(schemas.MODEL_FEATURES)
    g = assigned.groupBy(F.col("cluster_id").cast("smallint").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(F.col("scaled")[j]).alias(f"c{j}") for j in range(n)])
    centroid = F.array(*[F.col(f"c{j}") for j in range(n)])
    names = F.array(*[F.lit(x) for x in schemas.MODEL_FEATURES])
    ranked = F.sort_array(F.transform(centroid, lambda v, i: F.struct(v.alias("v"), (-i).alias("neg_pos"))),
                          asc=False)
    top_features = F.transform(F.slice(ranked, 1, top), lambda s: names[-s["neg_pos"]])
    return g.select("cluster_id", "size", centroid.alias("centroid"), top_features.alias("top_features"))


def name_personas(profile: DataFrame, rules=config.PERSONA_RULES, default: str = config.DEFAULT_PERSONA
                  ) -> DataFrame:
    """One persona label per cluster from its dominant scaled features.

    A rule applies when its top feature is among the cluster's top features with
    a positive centroid value. The applicable rule with the highest top-feature
    value wins, then the higher mean of its supporting features, then rule order.
    """
    candidates = []
    for order, (label, top_feature, support) in enumerate(rules):
        value = F.col("centroid")[FEATURE_INDEX[top_feature]]
        support_mean = sum((F.col("centroid")[FEATURE_INDEX[s]] for s in support), F.lit(0.0)) / len(support)
        applies = F.array_contains("top_features", top_feature) & (value > 0)
        candidates.append(F.when(applies, F.struct(value.alias("v"), support_mean.alias("s"),
                                                   F.lit(-order).alias("o"), F.lit(label).alias("label"))))
    best = F.array_max(F.array_compact(F.array(*candidates)))
    return profile.select("cluster_id", F.coalesce(best["label"], F.lit(default)).alias("persona_label"))


def named_centroids(profile: DataFrame, names: DataFrame) -> list[tuple[int, str, list[float]]]:
    """(cluster_id, label, centroid) for each cluster; one row per cluster."""
    rows = profile.join(names, "cluster_id").select("cluster_id", "persona_label", "centroid").collect()
    return [(int(r["cluster_id"]), r["persona_label"], list(r["centroid"])) for r in rows]


def centroid_distances(scaled: DataFrame, centroids: Sequence[tuple[int, str, Sequence[float]]]) -> DataFrame:
    """Nearest named centroid per user, and distances to the nearest subscription-focused and
    high-value-shopper centroids (null when no cluster carries the label)."""
    ordered = sorted(centroids, key=lambda c: c[0])
    ids = [c[0] for c in ordered]
    with_d = scaled.select("user_id", distance_array(F.col("scaled"), [c[2] for c in ordered]).alias("_d"))
    d = F.col("_d")
    best = F.array_min(d)
    position = F.array_position(d, best).cast("int")
    nearest_id = F.element_at(F.array(*[F.lit(i) for i in ids]), position)
    nearest_label = F.element_at(F.array(*[F.lit(c[1]) for c in ordered]), position)

    def to_label(name: str) -> Column:
        idx = [i for i, c in enumerate(ordered) if c[1] == name]
        if not idx:
            return F.lit(None).cast("double")
        return F.array_min(F.array(*[d[i] for i in idx]))

    return with_d.select("user_id", nearest_id.cast("smallint").alias("nearest_cluster_id"),
                         nearest_label.alias("nearest_label"), best.alias("distance"),
                         to_label("subscription_focused").alias("dist_subscription_focused"),
                         to_label("high_value_shopper").alias("dist_high_value_shopper"))


def interpretability(names: DataFrame, k: int, default: str = config.DEFAULT_PERSONA) -> float:
    """Distinct non-default labels divided by min(k, 8)."""
    distinct = names.filter(F.col("persona_label") != default).select("persona_label").distinct().count()
    return distinct / min(k, len(config.PERSONA_RULES))


# Model selection, ensembles and density --------------------------------------------------------

def select_model(scaled: DataFrame, algorithms: Sequence[str] = ("kmeans", "bisecting_kmeans", "gmm"),
                 k_values: Sequence[int] = config.K_RANGE, seed: int = config.SEED,
                 stability_seeds: Sequence[int] = (42, 43, 44), sample_size: int = config.SILHOUETTE_SAMPLE,
                 weights: dict = config.SELECTION_WEIGHTS, parallelism: int = 8) -> DataFrame:
    """Sweep algorithm and k; score = weighted silhouette, interpretability and stability.

    One row per run with its parts and total; ``selected`` marks the best run
    (ties to the smaller k). The scaled matrix is checkpointed once and shared by
    every fit; fits are submitted from ``parallelism`` threads so their Spark jobs
    share the cluster instead of queueing one after another. The cluster ids of all runs of an algorithm
    go into one table, from which they are measured together.
    """
    base = checkpointed(scaled.select("user_id", "scaled"))
    seeds = [seed] + [s for s in stability_seeds if s != seed]
    fits = {f"run_{k}_{s}": (k, s) for k in k_values for s in seeds}
    main = [f"run_{k}_{seed}" for k in k_values]

    def sweep(algorithm: str, pool: ThreadPoolExecutor) -> list[tuple]:
        labelled = base
        # Fitted once, before the threads start: the decomposition behind it fails when several run at the same time.
        pca = principal_components(base) if algorithm == "gmm" else None
        for name, run in zip(fits, pool.map(lambda f: fit(algorithm, base, *f, n_init=1, exact=False, pca=pca), fits.values()), strict=True):
            labelled = run.label(labelled, name)
        labelled = checkpointed(labelled)
        found = {main[r["run"]]: r["silhouette"] or 0.0 for r in silhouettes(labelled, main, sample_size, seed).collect()}

        def labels(k: int, of: int) -> DataFrame:
            return labelled.select("user_id", "scaled", F.col(f"run_{k}_{of}").alias("cluster_id"))

        def evaluate(k: int) -> tuple:
            sil = found[f"run_{k}_{seed}"]
            interp = interpretability(name_personas(cluster_profile(labels(k, seed))), k)
            aris = [adjusted_rand_index(contingency(labels(k, a), labels(k, b))) for a, b in combinations(seeds, 2)]
            stab = float(np.mean(aris)) if aris else 1.0
            total = (weights["silhouette"] * sil + weights["interpretability"] * interp
                     + weights["stability"] * stab)
            return (algorithm, k, float(sil), float(interp), stab, float(total))

        return list(pool.map(evaluate, k_values))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [row for algorithm in algorithms for row in sweep(algorithm, pool)]
    best = max(rows, key=lambda r: (r[5], -r[1]))
    out = [(*r, r is best) for r in rows]
    return scaled.sparkSession.createDataFrame(
        out, "algorithm STRING, k INT, silhouette DOUBLE, interpretability DOUBLE, stability DOUBLE, "
             "score DOUBLE, selected BOOLEAN")


def cluster_ensemble(runs: Sequence[DataFrame], best: int = 0) -> DataFrame:
    """Consensus assignment: align each run to the best one by largest overlap, then majority vote.

    Each run is (``user_id``, ``cluster_id``). A label of another run maps to the
    best run's label it shares most users with (ties to the smaller label). Each
    user takes the label most runs give it; ties go to the best run's label.
    """
    ref = runs[best].select("user_id", F.col("cluster_id").alias("ref"))
    aligned = []
    for i, run in enumerate(runs):
        r = run.select("user_id", F.col("cluster_id").alias("own"))
        if i == best:
            aligned.append(r.select("user_id", F.col("own").alias("label"), F.lit(i).alias("run")))
            continue
        overlap = r.join(ref, "user_id").groupBy("own", "ref").agg(F.count(F.lit(1)).alias("n"))
        mapping = overlap.groupBy("own").agg(F.max_by("ref", F.struct("n", -F.col("ref"))).alias("label"))
        aligned.append(r.join(F.broadcast(mapping), "own", "left")
                       .select("user_id", F.coalesce("label", "own").alias("label"), F.lit(i).alias("run")))
    votes = aligned[0]
    for a in aligned[1:]:
        votes = votes.unionByName(a)
    tally = votes.groupBy("user_id", "label").agg(F.count(F.lit(1)).alias("votes"),
                                                  F.max(F.col("run") == best).alias("from_best"))
    winner = tally.groupBy("user_id").agg(
        F.max_by("label", F.struct("votes", "from_best", -F.col("label"))).alias("cluster_id"),
        F.max("votes").alias("votes"))
    return winner.withColumn("agreement", F.col("votes") / F.lit(len(runs))).drop("votes")


def density_discovery(scaled: DataFrame, eps: float = 1.0, min_points: int = 5, dims: int = 3) -> DataFrame:
    """Grid-density clusters over a low-dimensional projection, with noise users marked.

    Vectors are projected onto their leading principal components and binned
    into cubes of side ``eps``. Cubes holding at least ``min_points`` users are
    dense; dense cubes that touch (including diagonally) form one cluster,
    found as connected components of cube adjacency (each cube has at most
    3^dims − 1 neighbours, so no all-pairs step exists). Users in a sparse cube
    next to a dense one join that cluster; the rest are noise (``-1``).
    The number of clusters is a suggestion for k.
    """
    v = _vectors(scaled)
    pca = PCA(k=dims, inputCol="v", outputCol="p").fit(v)
    proj = pca.transform(v).select("user_id", vector_to_array("p").alias("p"))
    cell = F.array(*[F.floor(F.col("p")[d] / F.lit(eps)).cast("long") for d in range(dims)])
    points = proj.select("user_id", cell.alias("cell"))
    counts = points.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    dense = counts.filter(F.col("n") >= min_points).select("cell")
    offsets = [list(o) for o in np.array(np.meshgrid(*[[-1, 0, 1]] * dims)).T.reshape(-1, dims)
               if any(o)]
    offset_arr = F.array(*[F.array(*[F.lit(int(x)) for x in o]) for o in offsets])
    neighbours = dense.select("cell", F.explode(offset_arr).alias("off")).select(
        "cell", F.zip_with("cell", "off", lambda a, b: a + b).alias("other"))
    edges = neighbours.join(dense.select(F.col("cell").alias("other")), "other").select("cell", "other")
    own = F.col("cell").cast("string")
    groups = connected_components(edges.select(own.alias("a"), F.col("other").cast("string").alias("b")))
    labels = checkpointed(dense.join(groups, own == F.col("node"), "left")
                          .select("cell", F.coalesce("component", own).alias("label")))
    border = (counts.filter(F.col("n") < min_points).select("cell")
              .select("cell", F.explode(offset_arr).alias("off"))
              .select("cell", F.zip_with("cell", "off", lambda a, b: a + b).alias("other"))
              .join(labels.select(F.col("cell").alias("other"), "label"), "other")
              .groupBy("cell").agg(F.min("label").alias("label")))
    cell_labels = labels.unionByName(border)
    ids = cell_labels.select("label").distinct()
    ids = hash_rank(ids, ["label"], 0).select("label", F.col("_rank").cast("int").alias("density_cluster"))
    out = (points.join(cell_labels, "cell", "left").join(ids, "label", "left")
           .select("user_id", F.coalesce("density_cluster", F.lit(-1)).alias("density_cluster")))
    n_clusters = ids.count()
    return out.withColumn("is_noise", F.col("density_cluster") == -1).withColumn(
        "n_clusters", F.lit(n_clusters).cast("int"))
