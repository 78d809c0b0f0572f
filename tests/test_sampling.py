"""Exact sizes, reproducibility and independence from partitioning of the seeded samplers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from readerscope import config
from readerscope.operators import sampling as sm


def _ids(spark, n, parts=4):
    return spark.range(n, numPartitions=parts).select((F.col("id") * 7919 + 13).alias("user_id"))


def test_exact_sample_size_and_stability(spark):
    a = {r.user_id for r in sm.exact_sample(_ids(spark, 1001, 3), 0.35, 42).collect()}
    b = {r.user_id for r in sm.exact_sample(_ids(spark, 1001, 11), 0.35, 42).collect()}
    assert len(a) == 350 and a == b
    c = {r.user_id for r in sm.exact_sample(_ids(spark, 1001), 0.35, 7).collect()}
    assert c != a


def test_hash_rank_is_a_permutation(spark):
    ranks = [r._rank for r in sm.hash_rank(_ids(spark, 5000), ["user_id"], 42, bucket_bits=6).collect()]
    assert sorted(ranks) == list(range(5000))


def test_cohort_quotas_sum_to_n():
    for n in (100, 1000, 100_000, 171):
        quotas = dict(sm.cohort_quotas(n, config.PERSONA_WEIGHTS))
        assert sum(quotas.values()) == n
        total = sum(w for _, w in config.PERSONA_WEIGHTS)
        for name, w in config.PERSONA_WEIGHTS:
            if name != "low_engager":
                assert quotas[name] == round(w / total * n)


def test_allocate_cohorts_exact_sizes(spark):
    out = sm.allocate_cohorts(_ids(spark, 1000), config.PERSONA_WEIGHTS, 42).collect()
    assert len({r.user_id for r in out}) == 1000
    sizes = Counter(r.cohort for r in out)
    assert dict(sizes) == {k: v for k, v in sm.cohort_quotas(1000, config.PERSONA_WEIGHTS) if v}


def test_quota_sample_counts(spark):
    labels = (["loyalist"] * 40 + ["subscription_focused"] * 25 + ["casual_reader"] * 900 + [None] * 35)
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "user_id BIGINT, persona_label STRING")
    out = sm.quota_sample(df, "persona_label", config.SUBSCRIPTION_SAMPLE_RATES, 0.10, 42).collect()
    got = Counter(r.persona_label for r in out)
    assert len(out) == 100 and len({r.user_id for r in out}) == 100
    assert got["loyalist"] == round(40 * 0.97) and got["subscription_focused"] == round(25 * 0.72)
    trimmed = sm.quota_sample(df, "persona_label", (("loyalist", 1.0), ("casual_reader", 0.5)), 0.10, 42).collect()
    assert len(trimmed) == 100 and len({r.user_id for r in trimmed}) == 100
    assert all(r.persona_label in ("loyalist", "casual_reader") for r in trimmed)


def test_weighted_assign_within_band(spark):
    labels = ["loyalist", "social_engager", "casual_reader", None]
    df = spark.range(40000).select(F.col("id").alias("user_id"),
                                   F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                (F.col("id") % 4 + 1).cast("int")).alias("persona_label"))
    out = sm.weighted_assign(df, "persona_label", config.PUSH_PLATFORMS, config.PUSH_PLATFORM_WEIGHTS,
                             config.PUSH_PLATFORM_DEFAULT_WEIGHTS, 42).collect()
    groups = Counter((r.persona_label, r.platform) for r in out)
    sizes = Counter(r.persona_label for r in out)
    for label in labels:
        weights = config.PUSH_PLATFORM_WEIGHTS.get(label, config.PUSH_PLATFORM_DEFAULT_WEIGHTS)
        for platform, w in zip(config.PUSH_PLATFORMS, weights):
            m = sizes[label]
            assert abs(groups[(label, platform)] - m * w) <= sm.expected_band(m, w)
