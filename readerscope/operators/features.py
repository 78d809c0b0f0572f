"""Per-user feature aggregates and the 64-column feature table.

Each source is reduced to one row per user before anything is joined, so the
joins see user-sized inputs that all share the ``user_id`` hash partitioning.
Raw web events are de-duplicated on ``event_id`` first (delivered copies are
identical rows); that shuffle is keyed on a near-unique id, so a hot user or a
shared kiosk browser cannot pile its rows into one task. Aggregations run as
partial plus final aggregates; distinct counts are planned by Catalyst with an
``Expand`` that is collapsed map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.functions import clamp01, ratio_rounded, typed_null


def _date(as_of: _dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))


def as_of_timestamp(as_of: _dt.date | str) -> Column:
    """Midnight of ``as_of`` as a ``timestamp_ntz`` literal."""
    return _date(as_of).cast("timestamp_ntz")


def resolved_rows(df: DataFrame) -> DataFrame:
    """Rows that belong to a known user (``user_id`` is not null)."""
    return df.filter(F.col("user_id").isNotNull())


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per delivered event: copies of an ``event_id`` are identical rows.

    Distinct over the projected columns is a plain hash aggregate (no sort), and
    its shuffle hashes whole rows, so a hot user or browser is spread evenly.
    """
    return events.distinct()


_WEB_COLUMNS = ("event_id", "user_id", "session_id", "event_date", "engagement_time_msec", "is_bounce",
                "device_category", "page_category")

# Web columns the feature build reads, plus the anonymous id that stitching needs.
STITCH_COLUMNS = (*_WEB_COLUMNS, "user_pseudo_id")


def _category_code(value: Column, categories: tuple[str, ...]) -> Column:
    """1-based position of ``value`` in ``categories`` (exact match), else 0, as a tinyint."""
    expr = F.lit(0)
    for i, c in reversed(list(enumerate(categories))):
        expr = F.when(value == c, F.lit(i + 1)).otherwise(expr)
    return expr.cast("tinyint")


def web_activity_counts(events: DataFrame) -> DataFrame:
    """Integer building blocks of the web features, one row per signed-in user.

    ``n`` rows, ``sessions`` distinct non-null sessions, ``bounced`` distinct sessions
    with a bounce event, ``active_days``, the engagement sum and count, device and
    category counts and the last event date.

    One shuffle by (user, session) co-locates each session's events, so the copy
    removal and a per-(session, day) partial aggregate run without moving data
    again; events without a session are placed by their own id, so a hot user's
    session-less events still spread. Device and page category travel as small
    codes, and the distinct counts run over session rows instead of event rows.
    """
    cats = schemas.AFFINITY_CATEGORIES
    ev = resolved_rows(events.select(*_WEB_COLUMNS)).select(
        "user_id", "event_id", "session_id", "event_date", "engagement_time_msec", "is_bounce",
        _category_code(F.col("device_category"), ("mobile", "desktop")).alias("device"),
        _category_code(F.col("page_category"), cats).alias("page"),
        F.xxhash64(F.coalesce(F.col("session_id"), F.col("event_id"))).alias("_sk"))
    ev = distinct_events(ev.repartition("user_id", "_sk"))
    per_day = ev.groupBy("user_id", "_sk", "session_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or("is_bounce").alias("bounce_any"),
        F.sum("engagement_time_msec").alias("engagement_sum"),
        F.count("engagement_time_msec").alias("engagement_n"),
        F.count_if(F.col("device") == 1).alias("mobile_n"),
        F.count_if(F.col("device") == 2).alias("desktop_n"),
        *[F.count_if(F.col("page") == i + 1).alias(f"{c}_n") for i, c in enumerate(cats)],
    )
    session = F.col("session_id")
    aggs = [
        F.sum("n").alias("n"),
        F.countDistinct(session).alias("sessions"),
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct(F.when(F.col("bounce_any"), session)).alias("bounced"),
        F.sum("engagement_sum").alias("engagement_sum"),
        F.sum("engagement_n").alias("engagement_n"),
        F.sum("mobile_n").alias("mobile_n"),
        F.sum("desktop_n").alias("desktop_n"),
        *[F.sum(f"{c}_n").alias(f"{c}_n") for c in cats],
        F.max("event_date").alias("last_event_date"),
    ]
    return per_day.groupBy("user_id").agg(*aggs)


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def web_activity_features(events: DataFrame) -> DataFrame:
    """Per-user reading activity, unrounded: sessions, pageviews, active days, duration,
    bounce, device mix, content shares and last visit date."""
    c = web_activity_counts(events)
    n, s = F.col("n"), F.col("sessions")
    return c.select(
        "user_id",
        s.alias("total_sessions"),
        n.alias("total_pageviews"),
        F.col("active_days"),
        (F.col("engagement_sum").cast("double") / F.col("engagement_n") / F.lit(1000.0)).alias(
            "avg_session_duration"),
        _safe_div(n, s).alias("pageviews_per_session"),
        _safe_div(F.col("bounced"), s).alias("bounce_rate"),
        _safe_div(F.col("mobile_n"), n).alias("mobile_ratio"),
        _safe_div(F.col("desktop_n"), n).alias("desktop_ratio"),
        *[_safe_div(F.col(f"{cat}_n"), n).alias(f"ratio_{cat}") for cat in schemas.AFFINITY_CATEGORIES],
        F.col("last_event_date"),
    )


def subscription_features(subscriptions: DataFrame, as_of: _dt.date | str = config.AS_OF) -> DataFrame:
    """Per-user subscription features as four independent maxima.

    ``days_until_renewal`` is the largest per-row value, where rows that are not
    active or past due, or have no billing date, count as 0.
    """
    status = F.col("status")
    active = status == "active"
    renew = F.when(status.isin("active", "past_due") & F.col("next_billing_date").isNotNull(),
                   F.datediff(F.col("next_billing_date"), _date(as_of))).otherwise(F.lit(0))
    return resolved_rows(subscriptions).groupBy("user_id").agg(
        F.coalesce(F.bool_or(active), F.lit(False)).alias("has_subscription"),
        F.coalesce(F.max(F.when(active, F.col("amount"))), F.lit(0).cast("decimal(10,2)"))
        .cast("decimal(10,2)").alias("subscription_amount"),
        F.max("billing_cycle_count").cast("int").alias("total_billing_cycles"),
        F.max(renew).cast("int").alias("days_until_renewal"),
    )


_NEWSLETTER_PASSTHROUGH = ("newsletter_count", "open_rate", "click_through_rate", "email_engagement_score",
                           *schemas.NEWSLETTER_FLAGS)


def current_newsletter_profiles(newsletter: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each user's current email profile: latest ``updated_at``, ties to the larger ``record_id``.

    ``max_by`` keeps this one aggregate with a map-side partial step, so a user
    with many profiles never gathers them in one place; only ``columns`` are read.
    """
    cols = [c for c in (columns or newsletter.columns) if c != "user_id"]
    best = F.max_by(F.struct(*cols), F.struct("updated_at", "record_id"))
    return (resolved_rows(newsletter).groupBy("user_id").agg(best.alias("p"))
            .select("user_id", *[F.col(f"p.{c}").alias(c) for c in cols]))


def newsletter_features(newsletter: DataFrame) -> DataFrame:
    """Email features passed through unchanged from each user's current profile."""
    return current_newsletter_profiles(newsletter, list(_NEWSLETTER_PASSTHROUGH)).select(
        "user_id", *_NEWSLETTER_PASSTHROUGH)


def social_features(social_events: DataFrame) -> DataFrame:
    """Per-user counts of comments, likes and shares; repeated engagement ids count once."""
    ev = distinct_events(resolved_rows(social_events.select("engagement_id", "user_id", "event_type")))
    t = F.col("event_type")
    return ev.groupBy("user_id").agg(
        F.count_if(t == "comment").alias("total_comments"),
        F.count_if(t == "like").alias("total_likes_given"),
        F.count_if(t == "share").alias("total_shares"),
    )


def commerce_features(affiliate_clicks: DataFrame) -> DataFrame:
    """Per-user clicks, conversions, revenue (every non-null amount) and distinct advertisers."""
    ev = distinct_events(resolved_rows(affiliate_clicks.select("click_id", "user_id", "advertiser_id", "converted",
                                                               "transaction_amount")))
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_affiliate_clicks"),
        F.count_if(F.col("converted")).alias("total_transactions"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("decimal(12,2)").alias("total_revenue_generated"),
        F.countDistinct("advertiser_id").alias("unique_advertisers_clicked"),
    )


def demographic_features(demographics: DataFrame) -> DataFrame:
    """Age band, income band and ``has_children`` of matched, non-excluded rows.

    If a user were matched twice, the row with the highest confidence, then the
    latest match date, then the smallest ``demo_id`` is used.
    """
    d = resolved_rows(demographics).filter(~F.col("excluded"))
    best = F.max_by(F.struct("age_range", "income_range", "has_children"),
                    F.struct("match_confidence", "match_date", -F.col("demo_id")))
    return (d.groupBy("user_id").agg(best.alias("d"))
            .select("user_id", "d.age_range", "d.income_range", "d.has_children"))


def ordinal_score(value: Column, bands: tuple[str, ...]) -> Column:
    """Position (1-based) of ``value`` in ascending ``bands``; anything else is 0."""
    expr = F.lit(0)
    for i, band in reversed(list(enumerate(bands))):
        expr = F.when(value == band, F.lit(i + 1)).otherwise(expr)
    return expr.cast("smallint")


def cold_start_label() -> Column:
    """Priority-ordered rule label over a feature row; first matching rule wins."""
    expr = F.lit(config.COLD_START_DEFAULT)
    for label, condition in reversed(config.COLD_START_RULES):
        expr = F.when(F.coalesce(F.expr(condition), F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def zero_impute(value: Column, sql_type: str) -> Column:
    """A missing count or amount becomes 0 (``false`` for booleans), in the declared type."""
    default = F.lit(False) if sql_type == "boolean" else F.lit(0)
    return F.coalesce(value, default).cast(sql_type)


def visit_recency(last_event_date: Column, as_of: _dt.date | str = config.AS_OF) -> Column:
    """Days from the last event to ``as_of``; 365 without events (future events make it negative)."""
    return F.coalesce(F.datediff(_date(as_of), last_event_date), F.lit(config.NO_VISIT_DAYS)).cast("int")


def account_tenure(created_at: Column, as_of: _dt.date | str = config.AS_OF) -> Column:
    """Days from the account's creation date to ``as_of``; 0 if unknown."""
    return F.coalesce(F.datediff(_date(as_of), F.to_date(created_at)), F.lit(0)).cast("int")


def social_score(comments: Column, likes: Column, shares: Column) -> Column:
    """3 × comments + likes + 2 × shares."""
    return (comments * 3 + likes + shares * 2).cast("int")


def commerce_ratios(clicks: Column, transactions: Column, revenue: Column) -> tuple[Column, Column]:
    """(conversion rate, average transaction value), 0 when the divisor is 0, rounded half up."""
    conversion = clamp01(ratio_rounded(transactions, clicks, 4, signed=False)).cast("decimal(5,4)")
    cents = (revenue * 100).cast("decimal(38,0)")
    average = ratio_rounded(cents, transactions * 100, 2).cast("decimal(10,2)")
    return conversion, average


def clip_rate(value: Column) -> Column:
    """A rate clamped to [0, 1] with null as 0, as ``decimal(5,4)``."""
    return clamp01(value).cast("decimal(5,4)")


def new_user_flag(total_sessions: Column, max_sessions: int = 0) -> Column:
    """True when the user has at most ``max_sessions`` sessions (0: never had a session)."""
    return total_sessions <= max_sessions


def hash_email(email: Column) -> Column:
    """The demographic match key: SHA-256 hex of the trimmed, lower-cased address."""
    return F.sha2(F.lower(F.trim(email)), 256)


def assemble_feature_rows(users: DataFrame, web_counts: DataFrame, subscriptions: DataFrame,
                          newsletter: DataFrame, social: DataFrame, commerce: DataFrame,
                          demographics: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Left-join per-user aggregates onto the user list, impute, derive and round (64 columns)."""
    base = users.select("user_id", F.col("created_at").alias("_user_created_at"))
    joined = (base.join(web_counts, "user_id", "left")
              .join(subscriptions, "user_id", "left")
              .join(newsletter, "user_id", "left")
              .join(social, "user_id", "left")
              .join(commerce, "user_id", "left")
              .join(demographics, "user_id", "left"))

    def z(name: str, typ: str) -> Column:
        return zero_impute(F.col(name), typ)

    n = F.coalesce(F.col("n"), F.lit(0))
    s = F.coalesce(F.col("sessions"), F.lit(0))
    clicks = F.coalesce(F.col("total_affiliate_clicks"), F.lit(0))
    txns = F.coalesce(F.col("total_transactions"), F.lit(0))
    revenue = F.coalesce(F.col("total_revenue_generated"), F.lit(0)).cast("decimal(12,2)")
    comments = z("total_comments", "int")
    likes = z("total_likes_given", "int")
    shares = z("total_shares", "int")
    ts = as_of_timestamp(as_of)
    pps = ratio_rounded(n, s, 4, signed=False).cast("decimal(8,4)")
    conversion, average = commerce_ratios(clicks, txns, revenue)
    values: dict[str, Column] = {
        "user_id": F.col("user_id"),
        "created_at": ts,
        "updated_at": ts,
        "is_new_user": new_user_flag(s),
        "total_sessions": s.cast("int"),
        "total_pageviews": n.cast("int"),
        "active_days": z("active_days", "int"),
        "avg_session_duration": ratio_rounded(F.col("engagement_sum"), F.col("engagement_n") * F.lit(1000), 2)
        .cast("decimal(10,2)"),
        "avg_pages_per_session": pps,
        "bounce_rate": clip_rate(ratio_rounded(F.col("bounced"), s, 4, signed=False)),
        "mobile_ratio": clip_rate(ratio_rounded(F.col("mobile_n"), n, 4, signed=False)),
        "desktop_ratio": clip_rate(ratio_rounded(F.col("desktop_n"), n, 4, signed=False)),
        "pageviews_per_session": pps,
        "days_since_last_visit": visit_recency(F.col("last_event_date"), as_of),
        "account_age_days": account_tenure(F.col("_user_created_at"), as_of),
    }
    for cat in schemas.AFFINITY_CATEGORIES:
        values[f"ratio_{cat}"] = clip_rate(ratio_rounded(F.col(f"{cat}_n"), n, 4, signed=False))
    values.update({
        "has_subscription": zero_impute(F.col("has_subscription"), "boolean"),
        "subscription_amount": z("subscription_amount", "decimal(10,2)"),
        "total_billing_cycles": z("total_billing_cycles", "int"),
        "days_until_renewal": z("days_until_renewal", "int"),
        "newsletter_count": z("newsletter_count", "smallint"),
        "open_rate": clip_rate(F.col("open_rate")),
        "click_through_rate": clip_rate(F.col("click_through_rate")),
        "email_engagement_score": z("email_engagement_score", "smallint"),
    })
    for flag in schemas.NEWSLETTER_FLAGS:
        values[flag] = zero_impute(F.col(flag), "boolean")
    values.update({
        "total_comments": comments,
        "total_likes_given": likes,
        "total_shares": shares,
        "social_engagement_score": social_score(comments, likes, shares),
        "total_affiliate_clicks": clicks.cast("int"),
        "total_transactions": txns.cast("int"),
        "total_revenue_generated": revenue,
        "conversion_rate": conversion,
        "avg_transaction_value": average,
        "unique_advertisers_clicked": z("unique_advertisers_clicked", "int"),
        "age_score": ordinal_score(F.col("age_range"), schemas.AGE_BANDS),
        "income_score": ordinal_score(F.col("income_range"), schemas.INCOME_BANDS),
        "has_children": zero_impute(F.col("has_children"), "boolean"),
    })
    types = schemas.column_types("feature_store")
    for name in schemas.MODEL_OUTPUTS:
        values[name] = typed_null(types[name])
    return joined.select(*[values[c].alias(c) for c in schemas.columns("feature_store")])


def build_feature_store(users: DataFrame, web_events: DataFrame, subscriptions: DataFrame,
                        newsletter: DataFrame, social_events: DataFrame, affiliate_clicks: DataFrame,
                        demographics: DataFrame, as_of: _dt.date | str = config.AS_OF) -> DataFrame:
    """One 64-column feature row per user, with model outputs left null.

    Push data feeds no feature. Missing numbers become 0, missing booleans false,
    recency without events is 365 days; rates are clamped to [0, 1] and rounded
    half up in exact integer arithmetic.
    """
    return assemble_feature_rows(
        users,
        web_activity_counts(web_events),
        subscription_features(subscriptions, as_of),
        newsletter_features(newsletter),
        social_features(social_events),
        commerce_features(affiliate_clicks),
        demographic_features(demographics),
        as_of,
    )


def point_in_time_sources(users: DataFrame, web_events: DataFrame, subscriptions: DataFrame,
                          newsletter: DataFrame, social_events: DataFrame, affiliate_clicks: DataFrame,
                          demographics: DataFrame, as_of: _dt.date | str) -> dict[str, DataFrame]:
    """The sources as they existed before ``as_of``: rows created (or events loaded) earlier."""
    cut = as_of_timestamp(as_of)
    return {
        "users": users.filter(F.col("created_at") < cut),
        "web_events": web_events.filter((F.col("event_timestamp") < cut) & (F.col("created_at") < cut)),
        "subscriptions": subscriptions.filter(F.col("created_at") < cut),
        "newsletter": newsletter.filter(F.col("created_at") < cut),
        "social_events": social_events.filter(F.col("engaged_at") < cut),
        "affiliate_clicks": affiliate_clicks.filter(F.col("click_timestamp") < cut),
        "demographics": demographics.filter(F.col("created_at") < cut),
    }


def feature_store_as_of(users: DataFrame, web_events: DataFrame, subscriptions: DataFrame,
                        newsletter: DataFrame, social_events: DataFrame, affiliate_clicks: DataFrame,
                        demographics: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Point-in-time build: the feature table as of an earlier day from the data that existed then."""
    src = point_in_time_sources(users, web_events, subscriptions, newsletter, social_events, affiliate_clicks,
                                demographics, as_of)
    return build_feature_store(as_of=as_of, **src)


def latest_active_subscription(subscriptions: DataFrame) -> DataFrame:
    """Each user's most recent active subscription (latest ``started_at``, ties to the larger id)."""
    cols = ["subscription_id", "plan_id", "amount", "billing_cycle_count", "next_billing_date", "started_at"]
    best = F.max_by(F.struct(*cols), F.struct("started_at", "subscription_id"))
    return (resolved_rows(subscriptions).filter(F.col("status") == "active")
            .groupBy("user_id").agg(best.alias("s"))
            .select("user_id", *[F.col(f"s.{c}").alias(c) for c in cols]))


FEATURE_PREVIEW_COLUMNS = ("user_id", "created_at", "is_new_user", "total_sessions", "avg_pages_per_session",
                           "bounce_rate", "days_since_last_visit", "account_age_days", "has_subscription",
                           "open_rate", "social_engagement_score", "conversion_rate", "avg_transaction_value",
                           "age_score", "persona_label")


def subscribed_list(flags=schemas.NEWSLETTER_FLAGS) -> Column:
    """Pipe-joined names of the set flags in fixed order, null when none is set."""
    names = [F.when(F.col(f), F.lit(f)) for f in flags]
    return F.nullif(F.concat_ws("|", *names), F.lit(""))


def rederive_newsletter_fields(newsletter: DataFrame, low: float = config.EMAIL_TIER_LOW,
                               high: float = config.EMAIL_TIER_HIGH) -> DataFrame:
    """Recompute each email profile's score, tier, newsletter count and subscription list.

    ``matches_stored`` is true when all four equal the stored values (null equal to null).
    """
    rate = F.col("open_rate")
    score = F.when(rate < F.lit(low), 0).when(rate < F.lit(high), 1).when(rate.isNotNull(), 2).cast("smallint")
    tier = F.when(rate < F.lit(low), "low").when(rate < F.lit(high), "medium").when(rate.isNotNull(), "high")
    count = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") for f in schemas.ML_NEWSLETTER_FLAGS),
                F.lit(0)).cast("smallint")
    listed = subscribed_list()
    derived = newsletter.select(
        "record_id", score.alias("d_score"), tier.alias("d_tier"), count.alias("d_count"), listed.alias("d_list"),
        "email_engagement_score", "engagement_tier", "newsletter_count", "subscribed_newsletters")
    same = (F.col("d_score").eqNullSafe(F.col("email_engagement_score"))
            & F.col("d_tier").eqNullSafe(F.col("engagement_tier"))
            & F.col("d_count").eqNullSafe(F.col("newsletter_count"))
            & F.col("d_list").eqNullSafe(F.col("subscribed_newsletters")))
    return derived.select("record_id", F.col("d_score").alias("email_engagement_score"),
                          F.col("d_tier").alias("engagement_tier"), F.col("d_count").alias("newsletter_count"),
                          F.col("d_list").alias("subscribed_newsletters"), same.alias("matches_stored"))
