"""Identity resolution: the anonymous-id bridge, event stitching and session summaries.

Web events are keyed by an anonymous browser id; one of those (a shared kiosk)
can hold a large share of all rows. Every per-id aggregate here uses functions
with a map-side partial step (``min``, ``max``, ``min_by``), so a hot id is
collapsed to one row per input partition before the shuffle. Stitching joins
only the events that lack a user id, and leaves signed-in events untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope import config
from readerscope.operators.features import as_of_timestamp, distinct_events, hash_email
from readerscope.operators.graph import connected_components
from readerscope.operators.sampling import dense_ids
from readerscope.operators.timeline import Nearest, by_day, look_around

BRIDGE_COLUMNS = ("bridge_id", "user_pseudo_id", "user_id", "first_seen_at", "last_seen_at")


def observed_identities(web_events: DataFrame) -> DataFrame:
    """Per anonymous id: first and last event time, and the user of its earliest signed-in event.

    Delivered copies are identical rows, and every aggregate here ignores
    repeats, so no de-duplication shuffle is needed. Events are first reduced to one row
    per id and user by plain minima and maxima, which need no sort.
    """
    pairs = web_events.groupBy("user_pseudo_id", "user_id").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    signed = F.when(F.col("user_id").isNotNull(), F.struct("first", "user_id"))
    return pairs.groupBy("user_pseudo_id").agg(
        F.min_by("user_id", signed).alias("derived_user_id"),
        F.min("first").alias("ev_first"),
        F.max("last").alias("ev_last"),
    )


def build_identity_bridge(stored: DataFrame, web_events: DataFrame, seed: int = config.SEED,
                          last_id: int | None = None, as_of: _dt.date | str = config.AS_OF) -> DataFrame:
    """Grow the stored bridge from web events without ever reassigning an existing mapping.

    Stored rows keep ``bridge_id`` and ``user_id``; their first and last seen
    times widen to cover the events. Anonymous ids seen signed in for the first
    time get the user of their earliest signed-in event (ties to the smaller
    user id) and a fresh id above the largest stored one, or above ``last_id`` if ``stored`` is only a part of the bridge.
    If the stored rows say when they were created and updated, so do the new ones; ``as_of`` is the day of the change.
    """
    obs = observed_identities(web_events)
    stamps = [c for c in ("created_at", "updated_at") if c in stored.columns]
    st = stored.select(*BRIDGE_COLUMNS, *stamps)
    j = st.join(obs, "user_pseudo_id", "full_outer")
    j = j.filter(F.col("bridge_id").isNotNull() | F.col("derived_user_id").isNotNull())
    seen_before = F.coalesce((F.col("ev_first") >= F.col("first_seen_at")) & (F.col("ev_last") <= F.col("last_seen_at")), F.lit(True))
    merged = j.select(
        "user_pseudo_id",
        "bridge_id",
        F.coalesce(F.col("user_id"), F.col("derived_user_id")).alias("user_id"),
        F.least(F.col("first_seen_at"), F.col("ev_first")).alias("first_seen_at"),
        F.greatest(F.col("last_seen_at"), F.col("ev_last")).alias("last_seen_at"),
        *[F.when(F.col("bridge_id").isNotNull() & (F.lit(c == "created_at") | seen_before), F.col(c)).otherwise(as_of_timestamp(as_of)).alias(c)
          for c in stamps],
    )
    start = (last_id if last_id is not None else stored.agg(F.max("bridge_id")).first()[0] or 0) + 1
    fresh = dense_ids(merged.filter(F.col("bridge_id").isNull()).drop("bridge_id"), "user_pseudo_id", start, seed,
                      "bridge_id")
    kept = merged.filter(F.col("bridge_id").isNotNull())
    columns = (*BRIDGE_COLUMNS, *stamps)
    return kept.select(*columns).unionByName(fresh.select(*columns))


def stitch_web_events(web_events: DataFrame, bridge: DataFrame) -> DataFrame:
    """Attribute anonymous events to the bridge user of their anonymous id.

    An event's own user id always wins; ``stitched`` marks events whose user came
    from the bridge. Only events without a user id take part in the join.
    """
    # Dealt out before copies are removed: a task that reads events would otherwise hold all of its different ones.
    ev = distinct_events(web_events.repartition(*web_events.columns))
    cols = ev.columns
    known = ev.filter(F.col("user_id").isNotNull()).withColumn("stitched", F.lit(False))
    anon = ev.filter(F.col("user_id").isNull())
    mapping = bridge.select("user_pseudo_id", F.col("user_id").alias("_bridge_user"))
    mapping = mapping.groupBy("user_pseudo_id").agg(F.min("_bridge_user").alias("_bridge_user"))
    resolved = anon.join(mapping, "user_pseudo_id", "left").select(
        *[F.col("_bridge_user").alias("user_id") if c == "user_id" else F.col(c) for c in cols],
        F.col("_bridge_user").isNotNull().alias("stitched"))
    return known.select(*cols, "stitched").unionByName(resolved)


def session_summary(web_events: DataFrame, bounce_msec: int = 10_000) -> DataFrame:
    """One row per (anonymous id, session): size, engagement, time span, user and bounce.

    A session bounced when it holds exactly one event and that event was engaged
    for less than ``bounce_msec``; the exported ``is_bounce`` flags are not used.
    One shuffle by session serves both the copy removal and the aggregate.
    """
    ev = web_events.select("event_id", "user_pseudo_id", "session_id", "user_id", "event_timestamp",
                           "engagement_time_msec").filter(F.col("session_id").isNotNull())
    ev = distinct_events(ev.repartition("user_pseudo_id", "session_id"))
    g = ev.groupBy("user_pseudo_id", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("event_count"),
        F.sum("engagement_time_msec").cast("bigint").alias("total_engagement_msec"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    bounced = (F.col("event_count") == 1) & (F.col("total_engagement_msec") < bounce_msec)
    return g.withColumn("bounced", F.coalesce(bounced, F.lit(False)))


def sessionize_events(web_events: DataFrame, gap_minutes: int = 30, bounce_msec: int = 10_000) -> DataFrame:
    """One row per visit over all events, also those delivered without a session id.

    Events of one browser that lack a session and follow each other within ``gap_minutes`` form a run. A run joins the session
    of the event right before it, else of the one right after it, if that lies within the gap; else it is a visit of
    its own, with a null session. ``added_events`` counts the events without a session id.
    """
    # Copies have the same browser and day, so the events move once for everything up to the visits.
    ev = distinct_events(by_day(web_events.select("event_id", "user_pseudo_id", "session_id", "user_id", "event_timestamp",
                                                  "engagement_time_msec"), "user_pseudo_id", "event_timestamp"))
    ev = look_around(ev, "user_pseudo_id", "event_timestamp", ["event_id"], before=Nearest("event_timestamp", itself=False),
                     after=Nearest("event_timestamp", after=True, itself=False))
    has_session, limit = F.col("session_id").isNotNull(), gap_minutes * 60_000_000

    def apart(earlier: str, later: str):
        return F.coalesce(F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) > limit, F.lit(True))

    # A run ends at an event with a session or at a gap, so the nearest such place tells what the run can join.
    bound = F.struct("session_id", "event_timestamp", "event_id")
    ev = ev.withColumn("start", F.when(has_session | apart("before", "event_timestamp"), bound))
    ev = ev.withColumn("end", F.when(has_session | apart("event_timestamp", "after"), bound)).drop("before", "after")
    ev = look_around(ev, "user_pseudo_id", "event_timestamp", ["event_id"], opened=Nearest("start"), closed=Nearest("end", after=True))
    session = F.coalesce("session_id", "opened.session_id", "closed.session_id")
    g = ev.groupBy(F.col("user_pseudo_id_day.key").alias("user_pseudo_id"), session.alias("session_id"), F.when(session.isNull(), F.col("opened.event_id")).alias("_run")).agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(~has_session).alias("added_events"),
        F.sum("engagement_time_msec").cast("bigint").alias("total_engagement_msec"))
    bounced = (F.col("event_count") == 1) & (F.col("total_engagement_msec") < bounce_msec)
    return g.drop("_run").withColumn("bounced", F.coalesce(bounced, F.lit(False)))


def resolve_by_email(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Fill a null ``user_id`` from the user whose trimmed, lower-cased email matches (smallest id)."""
    norm = users.select(F.lower(F.trim("email")).alias("_email"), "user_id").groupBy("_email").agg(
        F.min("user_id").alias("_email_user"))
    cols = profiles.columns
    j = profiles.join(norm, F.lower(F.trim(profiles["email"])) == norm["_email"], "left")
    return j.select(*[F.coalesce(F.col("user_id"), F.col("_email_user")).alias("user_id") if c == "user_id"
                      else F.col(c) for c in cols])


def user_email_keys(users: DataFrame) -> DataFrame:
    """Each user's demographic match key: SHA-256 hex of the trimmed, lower-cased email."""
    return users.select("user_id", hash_email(F.col("email")).alias("email_key"))


def resolve_by_hashed_email(rows: DataFrame, users: DataFrame, hashed_col: str = "hashed_email",
                            out_col: str = "resolved_user_id") -> DataFrame:
    """The user whose email key equals the row's lower-cased hash (smallest id if several), else null."""
    keys = user_email_keys(users).groupBy("email_key").agg(F.min("user_id").alias(out_col))
    return rows.join(keys, F.lower(rows[hashed_col]) == keys["email_key"], "left").drop("email_key")


def resolve_by_external_id(push: DataFrame, users: DataFrame, out_col: str = "resolved_user_id") -> DataFrame:
    """The user whose decimal id text equals the trimmed ``external_id``, else null."""
    ids = users.select(F.col("user_id").cast("string").alias("_uid_text"), F.col("user_id").alias(out_col))
    ids = ids.groupBy("_uid_text").agg(F.min(out_col).alias(out_col))
    j = push.join(ids, F.trim(push["external_id"]) == ids["_uid_text"], "left")
    return j.drop("_uid_text")


def reader_households(users: DataFrame, web_events: DataFrame, bridge: DataFrame) -> DataFrame:
    """(user_id, household_id, accounts, browsers): accounts connected by shared browsers or equal email addresses.

    ``household_id`` is the smallest user_id of the household. Everyone on a browser is linked with its smallest
    user_id, not with each other, so a browser that thousands share gives thousands of links.
    """
    accounts = users.select("user_id").distinct()
    seen = (web_events.select("user_pseudo_id", "user_id").unionByName(bridge.select("user_pseudo_id", "user_id"))
            .dropna().distinct().join(accounts, "user_id"))
    browsers = seen.groupBy("user_pseudo_id").agg(F.min("user_id").alias("first"))
    email = F.lower(F.trim("email"))
    addresses = users.filter(email != "").select(email.alias("email"), "user_id")
    links = seen.join(browsers, "user_pseudo_id").select("user_id", "first").unionByName(
        addresses.join(addresses.groupBy("email").agg(F.min("user_id").alias("first")), "email").select("user_id", "first"))
    linked = connected_components(links, "user_id", "first").select(F.col("node").alias("user_id"), F.col("component").alias("household_id"))
    members = accounts.join(linked, "user_id", "left").withColumn("household_id", F.coalesce("household_id", "user_id"))
    owned = (browsers.withColumnRenamed("first", "user_id").join(members, "user_id")
             .groupBy("household_id").agg(F.count(F.lit(1)).alias("browsers")))
    sizes = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("accounts")).join(owned, "household_id", "left")
    return members.join(sizes, "household_id").select("user_id", "household_id", "accounts", F.coalesce("browsers", F.lit(0)).alias("browsers"))
