"""Data-quality checks, constraint enforcement and drift monitoring.

Checks return rows of (``check``, ``subject``, ``observed``, ``expected``, ``passed``).
Each check is one aggregate per table; several checks over one table share one
scan. Parquet cannot declare constraints, so ``constraint_reasons`` runs before
every write and splits rows into accepted and rejected.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators.features import as_of_timestamp, distinct_events
from readerscope.sources.snapshots import checkpointed
from readerscope.sources.tables import MALFORMED

CHECK_SCHEMA_TEXT = "check STRING, subject STRING, observed DOUBLE, expected STRING, passed BOOLEAN"
CHECK_SCHEMA_NUMERIC = "check STRING, subject STRING, observed DOUBLE, expected DOUBLE, passed BOOLEAN"


def _check_row(df: DataFrame, check: str, subject: str, observed: Column, expected: Column,
               passed: Column) -> DataFrame:
    return df.agg(observed.cast("double").alias("observed")).select(
        F.lit(check).alias("check"), F.lit(subject).alias("subject"), "observed",
        expected.alias("expected"), passed.alias("passed"))


def _violations(df: DataFrame, check: str, counts: dict[str, Column]) -> DataFrame:
    """A row per subject with its number of violations, all counted in one pass over the table."""
    found = F.array(*[F.struct(F.lit(subject).alias("subject"), n.cast("double").alias("observed"))
                      for subject, n in counts.items()])
    return df.agg(found.alias("found")).select(F.inline("found")).select(
        F.lit(check).alias("check"), "subject", "observed", F.lit("0").alias("expected"),
        (F.col("observed") == 0).alias("passed"))


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def check_row_count(features: DataFrame, expected: int) -> DataFrame:
    """The feature table has exactly ``expected`` rows."""
    rows = features.agg(F.count(F.lit(1)).cast("double").alias("observed"))
    return rows.select(F.lit("row_count").alias("check"), F.lit("feature_store").alias("subject"), "observed",
                       F.lit(float(expected)).alias("expected"),
                       (F.col("observed") == F.lit(float(expected))).alias("passed"))


def check_feature_nulls(features: DataFrame, minimum: float = config.MIN_FEATURE_COVERAGE,
                        feature_names: Iterable[str] = schemas.MODEL_FEATURES) -> DataFrame:
    """Non-null share of each model feature, in one aggregate plus an unpivot."""
    names = list(feature_names)
    rows = F.greatest(F.count(F.lit(1)), F.lit(1))
    wide = features.agg(*[(F.count(c) / rows).alias(c) for c in names])
    long = wide.unpivot([], names, "subject", "observed")
    return long.select(F.lit("feature_nulls").alias("check"), "subject", F.col("observed").cast("double"),
                       F.lit(minimum).alias("expected"), (F.col("observed") >= F.lit(minimum)).alias("passed"))


def check_source_coverage(tables: dict[str, DataFrame], users_rows: int,
                          targets: Iterable[tuple[str, float]] = config.SOURCE_COVERAGE_TARGETS,
                          tolerance: float = config.SOURCE_COVERAGE_TOLERANCE) -> DataFrame:
    """Rows per user of each source (rows, not distinct users) against its target."""
    frames = []
    for name, target in targets:
        obs = F.count(F.lit(1)).cast("double") / F.lit(float(users_rows)) if users_rows else F.lit(None)
        frames.append(tables[name].agg(obs.cast("double").alias("observed")).select(
            F.lit("source_coverage").alias("check"), F.lit(name).alias("subject"), "observed",
            F.lit(float(target)).alias("expected"),
            F.coalesce(F.abs(F.col("observed") - F.lit(target)) <= F.lit(tolerance + 1e-12),
                       F.lit(False)).alias("passed")))
    return _union(frames)


def quality_gate(checks: DataFrame, spark: SparkSession | None = None, numeric: bool = True) -> DataFrame:
    """All check rows plus a final ``gate`` row that passes only if every check passed.

    The check rows are a small, bounded set (one per check), so they are
    materialised once and the verdict is computed from them.
    """
    spark = spark or checks.sparkSession
    rows = checks.collect()
    verdict = all(bool(r["passed"]) for r in rows)
    schema = CHECK_SCHEMA_NUMERIC if numeric else CHECK_SCHEMA_TEXT
    data = [tuple(r) for r in rows] + [("gate", "all", None, None, verdict)]
    return spark.createDataFrame(data, schema)


def gate_passed(checks_with_gate: DataFrame) -> bool:
    """The verdict of a ``quality_gate`` result."""
    row = checks_with_gate.filter(F.col("check") == "gate").select("passed").collect()
    return bool(row and row[0]["passed"])


def validate_feature_store(features: DataFrame, tables: dict[str, DataFrame],
                           minimum: float = config.MIN_FEATURE_COVERAGE,
                           targets: Iterable[tuple[str, float]] = config.SOURCE_COVERAGE_TARGETS,
                           tolerance: float = config.SOURCE_COVERAGE_TOLERANCE) -> DataFrame:
    """Row count, per-feature coverage and per-source coverage; a ``gate`` row passes only if all do.

    ``tables`` holds users and the coverage sources; the checked feature table
    stands in for ``feature_store``. Every raw count comes from one job (a union
    of one-row aggregates), and every check is evaluated even after a failure.
    """
    spark = features.sparkSession
    sources = dict(tables)
    sources["feature_store"] = features
    names = list(schemas.MODEL_FEATURES)
    metric_rows = features.agg(*[F.count(c).alias(c) for c in names]).unpivot([], names, "metric", "value")
    metric_rows = metric_rows.select(F.concat(F.lit("nonnull:"), "metric").alias("metric"),
                                     F.col("value").cast("bigint").alias("value"))
    for name in ["users"] + [n for n, _ in targets]:
        metric_rows = metric_rows.unionByName(
            sources[name].agg(F.count(F.lit(1)).alias("value")).select(F.lit(f"rows:{name}").alias("metric"),
                                                                        "value"))
    metrics = {r["metric"]: r["value"] for r in metric_rows.collect()}
    users_rows = metrics["rows:users"]
    feature_rows = metrics["rows:feature_store"]
    rows = [("row_count", "feature_store", float(feature_rows), float(users_rows), feature_rows == users_rows)]
    for name in names:
        observed = metrics[f"nonnull:{name}"] / max(feature_rows, 1)
        rows.append(("feature_nulls", name, observed, minimum, observed >= minimum))
    for name, target in targets:
        observed = metrics[f"rows:{name}"] / users_rows if users_rows else None
        ok = observed is not None and abs(observed - target) <= tolerance + 1e-12
        rows.append(("source_coverage", name, observed, float(target), ok))
    rows.append(("gate", "all", None, None, all(r[4] for r in rows)))
    return spark.createDataFrame(rows, CHECK_SCHEMA_NUMERIC)


def check_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """No row without a user id, per table."""
    frames = []
    for name in ("users", "subscriptions", "social_events", "push_subscribers", "affiliate_clicks",
                 "demographics", "newsletter"):
        obs = F.count_if(F.col("user_id").isNull())
        frames.append(_check_row(tables[name], "null_keys", name, obs, F.lit("0"), F.lit(True)))
    return _union(frames).withColumn("passed", F.col("observed") == 0)


def check_event_volume(web_events: DataFrame, users: DataFrame,
                       low: int = config.EVENT_VOLUME_LOW, high: int = config.EVENT_VOLUME_HIGH) -> DataFrame:
    """Distinct web events lie between ``low`` and ``high`` times the covered users."""
    covered = users.agg(F.floor(F.count(F.lit(1)) * F.lit(config.EVENT_VOLUME_USER_COVERAGE).cast("decimal(4,2)"))
                        .cast("bigint").alias("c"))
    events = web_events.agg(F.countDistinct("event_id").alias("e"))
    c = covered.collect()[0]["c"]
    lo, hi = low * c, high * c
    return events.select(F.lit("event_volume").alias("check"), F.lit("web_events").alias("subject"),
                         F.col("e").cast("double").alias("observed"), F.lit(f"[{lo}, {hi}]").alias("expected"),
                         ((F.col("e") >= lo) & (F.col("e") <= hi)).alias("passed"))


def check_unique(tables: dict[str, DataFrame], keys: Iterable[tuple[str, str]] = schemas.UNIQUE_KEYS) -> DataFrame:
    """Number of distinct non-null values that occur in more than one row, per key."""
    frames = []
    for table, col in keys:
        repeated = (tables[table].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1))
        frames.append(_check_row(repeated, "unique", f"{table}.{col}", F.count(F.lit(1)), F.lit("0"), F.lit(True)))
    return _union(frames).withColumn("passed", F.col("observed") == 0)


def check_domains(tables: dict[str, DataFrame], domains: dict | None = None) -> DataFrame:
    """Rows whose non-null coded value is not exactly in its allowed list; copies count."""
    counts: dict[str, dict[str, Column]] = {}
    for (table, col), allowed in (domains or schemas.DOMAINS).items():
        bad = F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        counts.setdefault(table, {})[f"{table}.{col}"] = bad
    return _union(_violations(tables[table], "domain", found) for table, found in counts.items())


_HASH_FORMAT = "^[0-9a-f]{64}$"


def derived_email_score(open_rate: Column, low: float = config.EMAIL_TIER_LOW,
                        high: float = config.EMAIL_TIER_HIGH) -> Column:
    """Engagement score from the open rate: 0 below ``low``, 1 below ``high``, else 2."""
    return (F.when(open_rate < F.lit(low), 0).when(open_rate < F.lit(high), 1).otherwise(2)).cast("smallint")


def check_invariants(users: DataFrame, web_events: DataFrame, demographics: DataFrame, newsletter: DataFrame,
                     as_of: _dt.date | str = config.AS_OF) -> DataFrame:
    """Cross-column sanity rules, counting violations per rule."""
    cut = as_of_timestamp(as_of)
    hashed_bad = F.col("hashed_email").isNotNull() & ~F.col("hashed_email").rlike(_HASH_FORMAT)
    flags = sum((F.col(f).cast("int") for f in schemas.ML_NEWSLETTER_FLAGS), F.lit(0))
    sessions = (distinct_events(web_events.select("event_id", "user_pseudo_id", "session_id", "is_bounce"))
                .filter(F.col("session_id").isNotNull())
                .groupBy("user_pseudo_id", "session_id")
                .agg(F.bool_or("is_bounce").alias("b"), F.count(F.lit(1)).alias("n")))
    rate_bad = ((F.col("open_rate") < 0) | (F.col("open_rate") > 1) | (F.col("click_through_rate") < 0)
                | (F.col("click_through_rate") > 1))
    per_table = [
        (users, {"account_age_range": F.count_if(~F.col("account_age_days").between(1, 3650)),
                 "users_hash_format": F.count_if(hashed_bad)}),
        (demographics, {"demographics_hash_format": F.count_if(hashed_bad)}),
        (web_events, {"future_events": F.countDistinct(F.when(F.col("event_timestamp") > cut, F.col("event_id")))}),
        (sessions, {"bounce_single_event": F.count_if(F.col("b") & (F.col("n") > 1))}),
        (newsletter, {
            "newsletter_count_flags": F.count_if(F.col("newsletter_count") != flags),
            "newsletter_score_rate":
                F.count_if(F.col("email_engagement_score") != derived_email_score(F.col("open_rate"))),
            "newsletter_rate_range": F.count_if(rate_bad)}),
    ]
    return _union(_violations(table, "invariant", counts) for table, counts in per_table)


def coverage_alerts(users: DataFrame, web_events: DataFrame, demographics: DataFrame,
                    min_web: float = config.MIN_WEB_COVERAGE,
                    min_demo: float = config.MIN_DEMOGRAPHIC_COVERAGE) -> DataFrame:
    """Distinct-user coverage of web activity and of usable demographics."""
    u = users.count()
    ids = users.select("user_id")
    # Distinct ids first: a busy user's events become one row before anything is shuffled.
    active = web_events.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    web_users = ids.join(active, "user_id", "left_semi")
    demo_users = ids.join(demographics.filter(~F.col("excluded")).select("user_id").distinct(), "user_id", "left_semi")

    def row(df: DataFrame, subject: str, minimum: float) -> DataFrame:
        obs = (F.count(F.lit(1)).cast("double") / F.lit(float(u))) if u else F.lit(None).cast("double")
        return df.agg(obs.alias("observed")).select(
            F.lit("coverage").alias("check"), F.lit(subject).alias("subject"), "observed",
            F.lit(f">= {minimum:.2f}").alias("expected"),
            F.coalesce(F.col("observed") >= F.lit(minimum), F.lit(False)).alias("passed"))

    return row(web_users, "web", min_web).unionByName(row(demo_users, "demographics", min_demo))


#: Up to so many unknown user ids (8 MB) go to every task, so that the rows stay where they are.
MOST_SENT_IDS = 1_000_000


def _mark_unknown_users(df: DataFrame, known_users: DataFrame) -> DataFrame:
    """Add ``_unknown_user``: the row's ``user_id`` if it is absent from ``known_users``, else null.

    Only distinct ids are held against the users. A plain join of the rows by user would bring all anonymous ones into one task.
    """
    unknown = checkpointed(df.select(F.col("user_id").alias("_unknown_user")).filter("_unknown_user is not null").distinct()
                           .join(known_users.select(F.col("user_id").alias("_unknown_user")), "_unknown_user", "left_anti"))
    found = unknown.count()
    if not found:
        return df.withColumn("_unknown_user", F.lit(None).cast("long"))
    if found <= MOST_SENT_IDS:
        return df.join(F.broadcast(unknown), df["user_id"] == unknown["_unknown_user"], "left")
    # Too many to send: each user's rows, and those without a user, are spread over several tasks.
    parts = 16
    rows = df.withColumn("_part", F.pmod(F.xxhash64(df.columns[0]), F.lit(parts)).cast("int"))
    unknown = unknown.withColumn("_unknown_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.join(unknown, (F.col("user_id") == F.col("_unknown_user")) & (F.col("_part") == F.col("_unknown_part")),
                     "left").drop("_part", "_unknown_part")


def constraint_reasons(df: DataFrame, table: str, known_users: DataFrame | None = None,
                       not_null: Iterable[str] | None = None, domains: bool = True,
                       lengths: bool | Mapping[str, int] = True) -> DataFrame:
    """Add ``reasons``: sorted distinct codes of every declared constraint the row breaks.

    Codes are ``not_null:<col>``, ``domain:<col>``, ``length:<col>``, ``malformed:<col>``
    (values that :func:`conform_schema` could not read as the declared type) and
    ``foreign_key:user_id`` (a non-null user id absent from ``known_users``).
    ``not_null`` overrides the declared non-null set; ``domains`` and ``lengths``
    switch those checks off for loads that repair such values instead. ``lengths`` may also give other limits.
    """
    checks: list[Column] = []
    for col in (schemas.NOT_NULL.get(table, ()) if not_null is None else not_null):
        checks.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    if domains:
        for (t, col), allowed in schemas.DOMAINS.items():
            if t == table:
                checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed),
                                     F.lit(f"domain:{col}")))
    if lengths:
        for col, limit in (schemas.MAX_LENGTHS.get(table, {}) if lengths is True else lengths).items():
            checks.append(F.when(F.length(F.col(col)) > limit, F.lit(f"length:{col}")))
    out = df
    if known_users is not None and table in schemas.USER_REFERENCES:
        out = _mark_unknown_users(df, known_users)
        checks.append(F.when(F.col("_unknown_user").isNotNull(), F.lit("foreign_key:user_id")))
    found = F.array_compact(F.array(*checks))
    if MALFORMED in df.columns:
        found = F.concat(found, F.transform(MALFORMED, lambda c: F.concat(F.lit("malformed:"), c)))
    return out.withColumn("reasons", F.array_sort(F.array_distinct(found))).drop("_unknown_user", MALFORMED)


def split_by_constraints(df: DataFrame, table: str, known_users: DataFrame | None,
                         **options) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reasons``, rejected rows with their ``reasons``)."""
    marked = constraint_reasons(df, table, known_users, **options)
    accepted = marked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = marked.filter(F.size("reasons") > 0)
    return accepted, rejected


CONSTRAINT_TABLES = ("users", "web_events", "subscriptions", "newsletter", "push_subscribers", "social_events",
                     "affiliate_clicks", "demographics")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored row that the schema's constraints would reject, with all its reasons."""
    users = tables["users"]
    frames = []
    for name in CONSTRAINT_TABLES:
        key = schemas.PRIMARY_KEYS[name]
        marked = constraint_reasons(tables[name], name, users)
        frames.append(marked.filter(F.size("reasons") > 0).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "reasons"))
    return _union(frames)


def row_count_deviation(loads: dict[str, tuple[DataFrame, str]],
                        max_deviation: float = config.MAX_ROW_COUNT_DEVIATION) -> DataFrame:
    """Distinct ids loaded per source and day, against the previous load day of that source.

    ``loads`` maps a source name to (table, id column); the load day is the date
    of ``created_at``. The window runs over the per-day counts only.
    """
    frames = []
    for name, (df, key) in loads.items():
        per_day = (df.select(key, F.to_date("created_at").alias("load_date"))
                   .groupBy("load_date").agg(F.countDistinct(key).alias("rows")))
        frames.append(per_day.select(F.lit(name).alias("source"), "load_date", "rows"))
    daily = _union(frames)
    w = Window.partitionBy("source").orderBy("load_date")
    prev = F.lag("rows").over(w)
    out = daily.withColumn("previous_rows", prev)
    dev = F.abs(F.col("rows") - F.col("previous_rows")).cast("double") / F.col("previous_rows").cast("double")
    out = out.withColumn("deviation", F.when(F.col("previous_rows") > 0, dev))
    return out.withColumn("flagged", F.coalesce(F.col("deviation") > F.lit(max_deviation), F.lit(False)))


def _shares(features: DataFrame, label: Column, alias: str) -> DataFrame:
    labelled = features.select(label.alias("persona_label")).filter(F.col("persona_label").isNotNull())
    g = labelled.groupBy("persona_label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return g.select("persona_label", (F.col("n") / total).cast("double").alias(alias))


def persona_drift(previous: DataFrame, current: DataFrame, previous_label: Column | None = None,
                  current_label: Column | None = None, max_drift: float = config.MAX_PERSONA_DRIFT) -> DataFrame:
    """Change in each persona's share of labelled users between two runs."""
    prev = _shares(previous, previous_label if previous_label is not None else F.col("persona_label"),
                   "previous_share")
    cur = _shares(current, current_label if current_label is not None else F.col("persona_label"),
                  "current_share")
    j = prev.join(cur, "persona_label", "full_outer")
    p = F.coalesce(F.col("previous_share"), F.lit(0.0))
    c = F.coalesce(F.col("current_share"), F.lit(0.0))
    rel = F.when(p != 0, F.abs(c - p) / p)
    return j.select("persona_label", p.alias("previous_share"), c.alias("current_share"),
                    rel.alias("relative_change"),
                    (F.coalesce(rel > F.lit(max_drift), F.lit(False)) | ((p == 0) & (c > 0))).alias("drifted"))


def feature_means(features: DataFrame, names: Iterable[str] = schemas.MODEL_FEATURES,
                  alias: str = "mean") -> DataFrame:
    """Mean of each model feature (booleans as 1/0) as rows of (feature, mean)."""
    names = list(names)
    types = dict(features.dtypes)

    def num(c: str) -> Column:
        return F.col(c).cast("int").cast("double") if types[c] == "boolean" else F.col(c).cast("double")

    wide = features.agg(*[F.avg(num(c)).alias(c) for c in names])
    return wide.unpivot([], names, "feature", alias)


def feature_drift(previous: DataFrame, current: DataFrame, max_drift: float = config.MAX_FEATURE_DRIFT,
                  allowed: int = config.MAX_DRIFTED_FEATURES) -> DataFrame:
    """Relative change of each model feature's mean, plus an ``alert`` row counting drifted features."""
    p = feature_means(previous, alias="previous_mean")
    c = feature_means(current, alias="current_mean")
    j = p.join(c, "feature", "full_outer")
    rel = F.when(F.col("previous_mean") != 0,
                 F.abs(F.col("current_mean") - F.col("previous_mean")) / F.abs(F.col("previous_mean")))
    drifted = (F.coalesce(rel > F.lit(max_drift), F.lit(False))
               | ((F.col("previous_mean") == 0) & (F.col("current_mean") != 0)))
    rows = j.select("feature", "previous_mean", "current_mean", rel.alias("relative_change"),
                    F.coalesce(drifted, F.lit(False)).alias("drifted"))
    alert = rows.agg(F.count_if("drifted").cast("double").alias("current_mean")).select(
        F.lit("alert").alias("feature"), F.lit(None).cast("double").alias("previous_mean"), "current_mean",
        F.lit(None).cast("double").alias("relative_change"), (F.col("current_mean") > allowed).alias("drifted"))
    return rows.unionByName(alert)


__all__ = [
    "check_domains", "check_event_volume", "check_feature_nulls", "check_invariants", "check_null_keys",
    "check_row_count", "check_source_coverage", "check_unique", "constraint_reasons", "constraint_violations",
    "coverage_alerts", "feature_drift", "feature_means", "gate_passed", "persona_drift", "quality_gate",
    "row_count_deviation", "split_by_constraints", "validate_feature_store",
]
