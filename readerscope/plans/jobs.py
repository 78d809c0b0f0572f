"""Runnable jobs: each takes a session and a tenant's table folder and returns a DataFrame.

A job reads the stored tables of one tenant (``root`` holds ``<table>.parquet``
folders), runs one operator or a chain of them and, where the job publishes a
table, writes a new snapshot under the session's shared folder before returning
the published rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession


from readerscope import config, schemas
from readerscope.operators import access
from readerscope.operators import audiences as au
from readerscope.operators import features as fe
from readerscope.operators import identity as idn
from readerscope.operators import loads as ld
from readerscope.operators import quality as qa
from readerscope.operators import reports as rp
from readerscope.sources import SnapshotTable, Tables, new_workspace

PREVIOUS_BUILD_AS_OF = _dt.date(2026, 5, 25)


def _sources(t: Tables) -> dict[str, DataFrame]:
    return {
        "users": t.users,
        "web_events": t.web_events,
        "subscriptions": t.subscriptions,
        "newsletter": t.newsletter,
        "social_events": t.social_events,
        "affiliate_clicks": t.affiliate_clicks,
        "demographics": t.demographics,
    }


def _coverage_sources(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in ("users", "identity_bridge", "subscriptions", "newsletter",
                                       "push_subscribers", "demographics")}


def current_features(spark: SparkSession, root: str, as_of=config.AS_OF) -> DataFrame:
    """This week's feature rows built from the tenant's sources (not written)."""
    return fe.build_feature_store(as_of=as_of, **_sources(Tables(spark, root)))


def publish_feature_table(spark: SparkSession, root: str, built: DataFrame, label: str) -> DataFrame:
    """Stage a built feature table, validate it and publish it only if the gate passes.

    Returns the staged rows (read back from the written snapshot, so lineage is cut).
    """
    table = SnapshotTable(spark, f"{new_workspace(spark, label)}/feature_store")
    staged = table.stage(built)
    checks = qa.validate_feature_store(staged.read(), _coverage_sources(Tables(spark, root)))
    if qa.gate_passed(checks):
        table.commit(staged, note="validated")
    return staged.read()


# Per-source features ---------------------------------------------------------------------------

def web_activity_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.web_activity_features(Tables(spark, root).web_events)


def subscription_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.subscription_features(Tables(spark, root).subscriptions, config.AS_OF)


def newsletter_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.newsletter_features(Tables(spark, root).newsletter)


def social_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.social_features(Tables(spark, root).social_events)


def commerce_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.commerce_features(Tables(spark, root).affiliate_clicks)


def demographic_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.demographic_features(Tables(spark, root).demographics)


def latest_active_subscription(spark: SparkSession, root: str) -> DataFrame:
    return fe.latest_active_subscription(Tables(spark, root).subscriptions)


def build_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: build, stage, validate and publish this week's feature table."""
    built = current_features(spark, root)
    published = publish_feature_table(spark, root, built, "feature_store")
    return published.select(*fe.FEATURE_PREVIEW_COLUMNS)


def feature_store_as_of(spark: SparkSession, root: str, as_of=PREVIOUS_BUILD_AS_OF) -> DataFrame:
    """Point-in-time build as of an earlier day, written as that day's snapshot."""
    built = fe.feature_store_as_of(as_of=as_of, **_sources(Tables(spark, root)))
    table = SnapshotTable(spark, f"{new_workspace(spark, 'feature_store_as_of')}/feature_store")
    return table.publish(built, note=f"as_of={as_of}").read().select(*fe.FEATURE_PREVIEW_COLUMNS)


# Reports ---------------------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.table_row_counts({name: t[name] for name in schemas.TABLES})


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.user_summary(Tables(spark, root).users)


def event_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rp.event_breakdown(Tables(spark, root).web_events)


def device_split(spark: SparkSession, root: str) -> DataFrame:
    return rp.device_split(Tables(spark, root).web_events)


def page_category_split(spark: SparkSession, root: str) -> DataFrame:
    return rp.page_category_split(Tables(spark, root).web_events)


def events_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rp.events_per_user_histogram(Tables(spark, root).web_events)


def subscription_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.subscription_summary(Tables(spark, root).subscriptions)


def payment_method_split(spark: SparkSession, root: str) -> DataFrame:
    return rp.payment_method_split(Tables(spark, root).subscriptions)


def email_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.email_tier_summary(Tables(spark, root).newsletter)


def newsletter_popularity(spark: SparkSession, root: str) -> DataFrame:
    return rp.newsletter_popularity(Tables(spark, root).newsletter)


def push_platform_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.push_platform_summary(Tables(spark, root).push_subscribers)


def social_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rp.social_breakdown(Tables(spark, root).social_events)


def social_per_user_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.social_per_user_summary(Tables(spark, root).social_events)


def commerce_by_category(spark: SparkSession, root: str) -> DataFrame:
    return rp.commerce_by_category(Tables(spark, root).affiliate_clicks)


def demographic_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return rp.demographic_crosstab(Tables(spark, root).demographics)


def match_confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rp.match_confidence_histogram(Tables(spark, root).demographics)


def persona_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rp.persona_distribution(Tables(spark, root).feature_store)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    return rp.feature_coverage(Tables(spark, root).feature_store)


def bounce_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rp.bounce_histogram(Tables(spark, root).feature_store)


def propensity_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.propensity_summary(Tables(spark, root).feature_store)


def affinity_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.affinity_summary(Tables(spark, root).feature_store)


def propensity_by_persona(spark: SparkSession, root: str) -> DataFrame:
    return rp.propensity_by_persona(Tables(spark, root).feature_store)


def top_users_in_persona(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_users_in_persona(Tables(spark, root).feature_store, "loyalist", 10)


def persona_profile(spark: SparkSession, root: str) -> DataFrame:
    return rp.persona_profile(Tables(spark, root).feature_store)


def top_events(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_events(Tables(spark, root).web_events, 10)


def approx_event_reach(spark: SparkSession, root: str) -> DataFrame:
    return rp.approx_event_reach(Tables(spark, root).web_events)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.orphan_report(t.users, {name: t[name] for name in rp.ORPHAN_SOURCES})


# Checks ----------------------------------------------------------------------------------------

def validate_feature_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.validate_feature_store(t.feature_store, _coverage_sources(t))


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.check_null_keys({name: t[name] for name in schemas.TABLES})


def check_event_volume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.check_event_volume(t.web_events, t.users)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.check_unique({name: t[name] for name in schemas.TABLES})


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.check_domains({name: t[name] for name in schemas.TABLES})


def check_invariants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.check_invariants(t.users, t.web_events, t.demographics, t.newsletter, config.AS_OF)


def coverage_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.coverage_alerts(t.users, t.web_events, t.demographics)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.constraint_violations({name: t[name] for name in schemas.TABLES})


def row_count_deviation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qa.row_count_deviation({
        "web_events": (t.web_events, "event_id"),
        "social_events": (t.social_events, "engagement_id"),
        "affiliate_clicks": (t.affiliate_clicks, "click_id"),
    })


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Last week's stored table against this week's build."""
    t = Tables(spark, root)
    return qa.feature_drift(t.feature_store, current_features(spark, root))


def persona_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored persona labels against this week's labels.

    Until this week's clustering has run, the current labels are the cold-start
    rules applied to every user of this week's build.
    """
    t = Tables(spark, root)
    current = current_features(spark, root)
    return qa.persona_drift(t.feature_store, current, current_label=fe.cold_start_label())


__all__ = [name for name in dir() if not name.startswith("_")]



def weekly_active_readers(spark: SparkSession, root: str) -> DataFrame:
    return rp.weekly_active_readers(Tables(spark, root).web_events)


def persona_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels against this week's labels (cold-start rules until clustering has run)."""
    t = Tables(spark, root)
    return rp.persona_transitions(t.feature_store, current_features(spark, root),
                                  current_label=fe.cold_start_label())


def subscriber_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement of this week's build per subscription status and plan."""
    return rp.subscriber_engagement(current_features(spark, root), Tables(spark, root).subscriptions)


# Audiences -------------------------------------------------------------------------------------

def commerce_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Affiliate clicks and revenue by the content viewed last before each click."""
    t = Tables(spark, root)
    return au.commerce_attribution(t.affiliate_clicks, au.page_views(t.web_events, t.identity_bridge))


def subscription_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many subscriptions of each plan and start month are left after each further 30 days."""
    t = Tables(spark, root)
    return au.subscription_retention(ld.merge_subscription_updates(t.subscriptions, t.subscription_updates))


def newsletter_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Newsletters to suggest to each reader, best first."""
    t = Tables(spark, root)
    return au.newsletter_recommendations(ld.refresh_newsletter(t.newsletter, t.users)[0], t.feature_store)


def audience_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Readers and recent page views by persona, age band and push opt-in."""
    t = Tables(spark, root)
    return au.audience_inventory(t.feature_store, ld.refresh_demographics(t.demographics, t.users)[0], t.push_subscribers,
                                 au.page_views(t.web_events, t.identity_bridge))


def reader_households(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by shared browsers and email addresses, to sell reach in households."""
    t = Tables(spark, root)
    return idn.reader_households(t.users, t.web_events, t.identity_bridge)


# Data access -----------------------------------------------------------------------------------

def export_reader_data(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """All stored rows about each reader in ``requests`` (user_id), written with a folder for each reader.

    Without requests, those readers are meant who turned push messages off.
    """
    t = Tables(spark, root)
    if requests is None:
        requests = t.push_subscribers.filter("not push_is_active").join(t.users, "user_id", "left_semi")
    path = f"{new_workspace(spark, 'data_access')}/readers"
    found = access.rows_about(requests, {name: t[name] for name in schemas.TABLES})
    # By ranges, so that a busy reader's rows are written by several tasks.
    found.repartitionByRange("user_id", "table_name", "record_key").write.partitionBy("user_id").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)
