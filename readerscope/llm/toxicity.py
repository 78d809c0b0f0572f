"""Toxicity scores from a linear classifier over character n-grams.

A text's features are its distinct character n-grams, hashed to a fixed number of buckets.
Each feature is scaled by its naive Bayes log-count ratio (how much likelier a
toxic text is to have it), and logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerscope.sources import checkpointed

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per bucket (zero for most) and the intercept."""

    weights: np.ndarray
    intercept: float


class NgramReader:
    """Finds the distinct n-gram buckets of texts; keeps one scratch array between texts."""

    def __init__(self) -> None:
        self._last = np.zeros(BUCKETS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        found = []
        code = chars * _FACTOR
        for n in range(2, max(LENGTHS) + 1):
            if len(chars) < n:
                break
            code = (code[:-1] ^ (code[:-1] >> np.uint64(32))) * _FACTOR + chars[n - 1:]
            if n in LENGTHS:
                found.append(((code * _FACTOR) >> np.uint64(44)).astype(np.int32))
        if not found:
            return np.empty(0, np.int32)
        buckets = np.concatenate(found)
        order = np.arange(len(buckets), dtype=np.int32)
        self._last[buckets] = order
        return buckets[self._last[buckets] == order]


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 16_000,
          n_features: int = 4_096, passes: int = 150, penalty: float = 1e-4) -> ToxicityModel | None:
    """Fit the classifier on ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) say 0 or 1.

    ``usable`` is a condition on ``doc_id``. At most ``max_rows`` labelled documents are
    used, half of them from either class if there are as many, chosen by a hash of their id; the ``n_features``
    n-grams that tell the classes apart best get a weight. Documents are
    weighted so that the classes count as often as among all labels. A document with
    both labels counts as toxic. None if there are no texts of one class.
    """
    known = (labels.filter("toxic in (0, 1) and doc_id is not null").filter(F.lit(True) if usable is None else usable)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
              for y in (0, 1)]
    # Bounded by max_rows, so it may go to every executor.
    sample = checkpointed(docs.select("doc_id", "text")
                          .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
                          .select("toxic", "text").repartition(8))
    counts = (sample.mapInPandas(_count_features, "feature int, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    n_toxic, n_clean = (sample.filter(F.col("toxic") == y).count() for y in (1, 0))
    if not n_toxic or not n_clean:
        return None
    rate_toxic, rate_clean = ((F.col(c) + 1) / (n + 2) for c, n in (("toxic", n_toxic), ("clean", n_clean)))
    pooled = (F.col("toxic") + F.col("clean") + 1) / (n_toxic + n_clean + 2)
    strength = F.abs(rate_toxic - rate_clean) / F.sqrt(pooled * (1 - pooled) + F.lit(1e-9))
    best = (counts.filter("toxic + clean >= 3").withColumn("ratio", F.log(rate_toxic / rate_clean))
            .orderBy(strength.desc(), "feature").limit(n_features).select("feature", "ratio").toPandas())
    scale = np.zeros(BUCKETS)
    scale[best["feature"]] = best["ratio"]

    def present(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = NgramReader()
        for frame in frames:
            found = [read(text) for text in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "features": [f[scale[f] != 0] for f in found]})

    rows = sample.mapInPandas(present, "toxic int, features array<int>").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    share = {y: totals[y] / sum(totals.values()) / np.mean(toxic == y) for y in (0, 1)}
    weights, intercept = _fit(list(rows["features"]), toxic, np.where(toxic == 1, share[1], share[0]),
                              scale, passes, penalty)
    return ToxicityModel(weights.astype(np.float32), intercept)


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of each row's whole text.

    Null and empty texts score by the share of toxic texts alone; without a model every text scores 0.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = NgramReader()
        for batch in texts:
            margins = np.array([model.weights[read(text)].sum(dtype=float) for text in batch]) + model.intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -60, 60))))

    return docs.withColumn("toxicity", toxicity("text"))


def _count_features(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    read, counts = NgramReader(), np.zeros((2, BUCKETS), np.int64)
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            counts[toxic][read(text)] += 1
    feature = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"feature": feature.astype(np.int32), "toxic": counts[1][feature], "clean": counts[0][feature]})


def _fit(features: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, scale: np.ndarray,
         passes: int, penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features by accelerated gradient descent."""
    used = np.flatnonzero(scale)
    place = np.zeros(len(scale), np.int64)
    place[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = place[np.concatenate(features).astype(np.int64)]
    value = scale[used][column]
    squared = np.bincount(row, value**2, len(features)) + 1
    rate = 1 / np.average(squared, weights=importance)
    importance = importance / importance.sum()
    weights, ahead = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for k in range(passes):
        margin = np.bincount(row, value * ahead[:-1][column], len(features)) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -60, 60))) - toxic) * importance
        slope = np.append(np.bincount(column, value * error[row], len(used)) + penalty * ahead[:-1], error.sum())
        new = ahead - rate * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    full = np.zeros(len(scale))
    full[used] = weights[:-1] * scale[used]
    return full, float(weights[-1])
