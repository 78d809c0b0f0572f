"""Seeded, exact sampling and cohort assignment.

Randomness is a salted 64-bit hash of the key, so results do not depend on how
the data is partitioned and reruns reproduce them. Exact sizes need exact
ranks; a global ``row_number`` would put every row in one task, so ranks are
built in two steps instead: rows fall into hash-ordered buckets, bucket counts
(at most ``buckets`` per stratum, a fixed bound) give each bucket's offset, and a
window inside each bucket adds the local position. A stratum holding a third of
all rows is still spread over all buckets.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerscope import config
from readerscope.functions import seeded_hash, seeded_uniform

_BUCKET_BITS = 12


def hash_rank(df: DataFrame, keys: Sequence[str], seed: int, stratum: str | None = None,
              bucket_bits: int = _BUCKET_BITS, rank_col: str = "_rank") -> DataFrame:
    """Add a 0-based exact rank by (seeded hash, keys), within ``stratum`` if given."""
    h = seeded_hash(seed, *keys)
    work = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    group = ([stratum] if stratum else []) + ["_b"]
    counts = work.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*([stratum] if stratum else [])).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(g).alias(f"_o{g}") for g in group],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = work["_b"] == offsets["_o_b"]
    if stratum:
        cond = cond & work[stratum].eqNullSafe(offsets[f"_o{stratum}"])
    joined = work.join(offsets, cond, "inner")
    local = Window.partitionBy(*group).orderBy("_h", *keys)
    ranked = joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(local) - 1)
    return ranked.drop("_h", "_b", "_offset", *[f"_o{g}" for g in group])


def _floor_fraction(n: int, fraction: float) -> int:
    return int((decimal.Decimal(n) * decimal.Decimal(str(fraction))).to_integral_value(decimal.ROUND_FLOOR))


def exact_sample(df: DataFrame, fraction: float, seed: int = config.SEED, key: str = "user_id") -> DataFrame:
    """Exactly ``floor(n · fraction)`` distinct rows, every row equally likely."""
    n = df.count()
    k = _floor_fraction(n, fraction)
    return hash_rank(df, [key], seed).filter(F.col("_rank") < k).drop("_rank")


def cohort_quotas(n: int, weights: Iterable[tuple[str, float]]) -> list[tuple[str, int]]:
    """Normalised weight × n rounded half to even; the largest cohort takes the remainder."""
    weights = list(weights)
    total = sum(w for _, w in weights)
    largest = max(weights, key=lambda x: x[1])[0]
    quotas = {name: round(w / total * n) for name, w in weights}
    quotas[largest] = n - sum(q for name, q in quotas.items() if name != largest)
    return [(name, quotas[name]) for name, _ in weights]


def _interval_label(rank: Column, quotas: list[tuple[str, int]]) -> Column:
    expr = F.lit(None).cast("string")
    edges = []
    acc = 0
    for name, q in quotas:
        acc += q
        edges.append((name, acc))
    for name, upper in reversed(edges):
        expr = F.when(rank < F.lit(upper), F.lit(name)).otherwise(expr)
    return expr


def allocate_cohorts(df: DataFrame, weights: Iterable[tuple[str, float]] = config.PERSONA_WEIGHTS,
                     seed: int = config.SEED, key: str = "user_id", cohort_col: str = "cohort") -> DataFrame:
    """Assign every row to one cohort; cohort sizes equal their quotas exactly."""
    n = df.count()
    quotas = cohort_quotas(n, weights)
    ranked = hash_rank(df.select(key), [key], seed)
    return ranked.select(key, _interval_label(F.col("_rank"), quotas).alias(cohort_col))


def quota_sample(df: DataFrame, stratum: str, rates: Iterable[tuple[str, float]], total_fraction: float = 0.10,
                 seed: int = config.SEED, trim: bool = True, key: str = "user_id") -> DataFrame:
    """Take ``round(size × rate)`` rows of each priority stratum, then fill to the total from the rest.

    With ``trim``, priority picks above the total are cut to a random subset of
    exactly the total. The stratum sizes are one small aggregate.
    """
    rates = dict(rates)
    n = df.count()
    total = _floor_fraction(n, total_fraction)
    sizes = {r[stratum]: r["n"] for r in
             df.filter(F.col(stratum).isin(*rates)).groupBy(stratum).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = {label: round(sizes.get(label, 0) * rate) for label, rate in rates.items()}
    base = df.select(key, stratum)
    priority = base.filter(F.col(stratum).isin(*rates))
    ranked = hash_rank(priority, [key], seed, stratum=stratum)
    pick = F.lit(False)
    for label, q in quota.items():
        pick = pick | ((F.col(stratum) == label) & (F.col("_rank") < q))
    picked = ranked.filter(pick).drop("_rank")
    chosen = sum(quota.values())
    if chosen > total and trim:
        return hash_rank(picked, [key], seed + 1).filter(F.col("_rank") < total).drop("_rank")
    rest = base.filter(~F.coalesce(F.col(stratum).isin(*rates), F.lit(False)))
    fill = max(total - chosen, 0)
    extra = hash_rank(rest, [key], seed + 2).filter(F.col("_rank") < fill).drop("_rank")
    return picked.unionByName(extra)


def weighted_assign(df: DataFrame, cohort: str, choices: Sequence[str],
                    weights: dict[str, Sequence[float]], default: Sequence[float], seed: int = config.SEED,
                    key: str = "user_id", out_col: str = "platform") -> DataFrame:
    """Draw one of ``choices`` per row from its cohort's normalised weights, independently per row."""
    u = seeded_uniform(seed, key)

    def pick(ws: Sequence[float]) -> Column:
        total = float(sum(ws))
        expr = F.lit(choices[-1])
        acc = 0.0
        bounds = []
        for choice, w in zip(choices, ws):
            acc += w / total
            bounds.append((choice, acc))
        for choice, upper in reversed(bounds[:-1]):
            expr = F.when(u < F.lit(upper), F.lit(choice)).otherwise(expr)
        return expr

    expr = pick(default)
    for label, ws in weights.items():
        expr = F.when(F.col(cohort) == label, pick(ws)).otherwise(expr)
    return df.select(key, cohort, expr.alias(out_col))


def dense_ids(df: DataFrame, key: str, start: int, seed: int = config.SEED, id_col: str = "new_id") -> DataFrame:
    """Give each row a unique id ``start, start+1, ...`` in seeded hash order of ``key``."""
    ranked = hash_rank(df, [key], seed)
    return ranked.withColumn(id_col, F.col("_rank") + F.lit(start)).drop("_rank")


def expected_band(m: int, w: float) -> float:
    """Allowed deviation of a weighted draw's count: 4·sqrt(m·w·(1−w)) + 1."""
    return 4 * math.sqrt(m * w * (1 - w)) + 1
