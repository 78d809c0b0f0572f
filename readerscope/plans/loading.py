"""Load, identity and maintenance jobs: each writes its output under a fresh workspace folder.

Exports are read with their declared schema. Rejected rows go to a quarantine
folder with their reasons; accepted rows are appended (skipping stored keys),
or replace the table as a new snapshot, or are merged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators import features as fe
from readerscope.operators import identity as idn
from readerscope.operators import loads as ld
from readerscope.operators import quality as qa
from readerscope.operators import sampling as sm
from readerscope.plans.jobs import current_features, publish_feature_table
from readerscope.sources import SnapshotCatalog, SnapshotTable, Tables, conform_schema, new_workspace, path_exists


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schemas.SCHEMAS[table]).parquet(path).select(*schemas.columns(table))


class LoadReport(NamedTuple):
    """Outcome of one load: rows appended and rows sent to quarantine."""

    appended: int
    quarantined: int


def ingest_export(spark: SparkSession, export: DataFrame, users: DataFrame, table: str, target: str,
                  quarantine_path: str, partition_col: str | None = None) -> LoadReport:
    """One idempotent append: conform, quarantine rejects, skip stored keys, append the rest."""
    key = schemas.PRIMARY_KEYS[table]
    # Dealt out by key, so that copies meet without another move and no task holds all rows of a large file.
    marked = qa.constraint_reasons(conform_schema(export, table).repartition(key), table, users).persist()
    try:
        accepted = marked.filter(F.size("reasons") == 0).drop("reasons")
        quarantined = ld.quarantine(marked.filter(F.size("reasons") > 0), quarantine_path, key)
        sizes = ld.partition_sizes(accepted, partition_col) if partition_col else None
        rows = ld.new_rows(accepted, _read_table(spark, target, table), key, partition_col,
                           list(sizes) if sizes is not None else None)
        return LoadReport(ld.append_rows(rows, target, partition_col, sizes, key=key), quarantined)
    finally:
        marked.unpersist()


def write_load_report(spark: SparkSession, report: LoadReport, table: str, path: str) -> None:
    """Append one JSON line describing a load (table, appended, quarantined)."""
    spark.createDataFrame([(table, report.appended, report.quarantined)],
                          "table_name STRING, appended BIGINT, quarantined BIGINT").coalesce(1) \
        .write.mode("append").json(path)


def _ingest_job(spark: SparkSession, root: str, table: str, partition_col: str | None) -> DataFrame:
    t = Tables(spark, root)
    ws = new_workspace(spark, f"ingest_{table}")
    target = f"{ws}/{table}"
    report = ingest_export(spark, t[table], t.users, table, target, f"{ws}/quarantine/{table}", partition_col)
    write_load_report(spark, report, table, f"{ws}/load_report")
    return _read_table(spark, target, table)


def ingest_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Daily web export into the events table, partitioned by event date."""
    return _ingest_job(spark, root, "web_events", "event_date")


def ingest_social_events(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_job(spark, root, "social_events", None)


def ingest_affiliate_clicks(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_job(spark, root, "affiliate_clicks", None)


def refresh_newsletter(spark: SparkSession, root: str) -> DataFrame:
    """Replace the email-profile table with the weekly export (one atomic switch)."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "refresh_newsletter")
    table, rejected = ld.refresh_newsletter(t.newsletter, t.users)
    ld.quarantine(rejected, f"{ws}/quarantine/newsletter", "record_id")
    return SnapshotTable(spark, f"{ws}/newsletter").publish(table).read()


def refresh_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Replace the demographic table with the monthly match file (one atomic switch)."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "refresh_demographics")
    table, rejected = ld.refresh_demographics(t.demographics, t.users)
    ld.quarantine(rejected, f"{ws}/quarantine/demographics", "demo_id")
    return SnapshotTable(spark, f"{ws}/demographics").publish(table).read()


def merge_subscription_updates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    snap = SnapshotTable(spark, f"{new_workspace(spark, 'subscriptions')}/subscriptions")
    return snap.publish(ld.merge_subscription_updates(t.subscriptions, t.subscription_updates)).read()


def ingest_push_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the push export into the (initially empty) stored table, resolving external ids."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "push_subscribers")
    table, rejected = ld.upsert_push_subscribers(t.push_subscribers, t.users, None)
    ld.quarantine(rejected, f"{ws}/quarantine/push_subscribers", "subscriber_id")
    return SnapshotTable(spark, f"{ws}/push_subscribers").publish(table).read()


def build_identity_bridge(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    snap = SnapshotTable(spark, f"{new_workspace(spark, 'identity_bridge')}/identity_bridge")
    return snap.publish(idn.build_identity_bridge(t.identity_bridge, t.web_events)).read().select(*idn.BRIDGE_COLUMNS)


def stitch_web_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return idn.stitch_web_events(t.web_events, t.identity_bridge)


STITCHED_COLUMNS = ("user_id", "is_new_user", "total_sessions", "total_pageviews", "active_days",
                    "avg_session_duration", "avg_pages_per_session", "bounce_rate", "mobile_ratio", "desktop_ratio",
                    "pageviews_per_session", "days_since_last_visit", *[f"ratio_{c}" for c in
                                                                        ("sports", "entertainment", "celebrity",
                                                                         "shopping", "opinion", "world_news",
                                                                         "business", "lifestyle")])


def stitched_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Stitch anonymous events through the bridge, then build, validate and publish features."""
    t = Tables(spark, root)
    events = t.web_events.select(*fe.STITCH_COLUMNS)
    stitched = idn.stitch_web_events(events, t.identity_bridge).drop("stitched")
    built = fe.build_feature_store(t.users, stitched, t.subscriptions, t.newsletter, t.social_events,
                                   t.affiliate_clicks, t.demographics, config.AS_OF)
    return publish_feature_table(spark, root, built, "stitched_feature_store").select(*STITCHED_COLUMNS)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return idn.session_summary(Tables(spark, root).web_events)


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    """Visits over all web events, with or without a session id."""
    return idn.sessionize_events(Tables(spark, root).web_events)


def rederive_newsletter_fields(spark: SparkSession, root: str) -> DataFrame:
    return fe.rederive_newsletter_fields(Tables(spark, root).newsletter)


def upsert_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Upsert this week's 54 non-model columns into the stored table, as a new snapshot."""
    t = Tables(spark, root)
    update = current_features(spark, root).drop(*schemas.MODEL_OUTPUTS)
    snap = SnapshotTable(spark, f"{new_workspace(spark, 'upsert')}/feature_store")
    merged = snap.publish(ld.upsert_features(t.feature_store, update), note="upsert")
    cols = ["user_id", "updated_at", "total_sessions", "total_pageviews", "days_since_last_visit",
            "has_subscription", "open_rate", "social_engagement_score", "conversion_rate", "age_score",
            "persona_label", "cluster_id", "last_updated", "churn_propensity_score"]
    return merged.read().select(*cols)


def delete_users(spark: SparkSession, root: str) -> DataFrame:
    """Delete every unregistered user across all eleven tables in one catalog commit."""
    t = Tables(spark, root)
    tables = {name: t[name] for name in schemas.TABLES}
    request = t.users.filter(~F.col("is_registered")).select("user_id")
    rewritten, summary = ld.delete_requested(tables, request)
    catalog = SnapshotCatalog(spark, f"{new_workspace(spark, 'deletion')}/catalog")
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = list(pool.map(lambda item: catalog.stage(item[0], item[1]), rewritten.items()))
    staged = dict(zip(rewritten, paths))
    counts = summary.collect()
    catalog.commit(staged, note="delete unregistered users")
    return spark.createDataFrame([tuple(r) for r in counts], summary.schema).select(
        "table_name", "rows_before", "rows_removed", "rows_nulled", "rows_after")


def exact_sample(spark: SparkSession, root: str) -> DataFrame:
    return sm.exact_sample(Tables(spark, root).users.select("user_id"), 0.35, config.SEED)


def allocate_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return sm.allocate_cohorts(Tables(spark, root).users.select("user_id"), config.PERSONA_WEIGHTS, config.SEED)


def quota_sample(spark: SparkSession, root: str) -> DataFrame:
    fs = Tables(spark, root).feature_store.select("user_id", "persona_label")
    return sm.quota_sample(fs, "persona_label", config.SUBSCRIPTION_SAMPLE_RATES, 0.10, config.SEED, trim=True)


def weighted_assign(spark: SparkSession, root: str) -> DataFrame:
    fs = Tables(spark, root).feature_store.select("user_id", "persona_label")
    return sm.weighted_assign(fs, "persona_label", config.PUSH_PLATFORMS, config.PUSH_PLATFORM_WEIGHTS,
                              config.PUSH_PLATFORM_DEFAULT_WEIGHTS, config.SEED)
