"""Exploration reports over the source tables and the feature table.

Each report is a grouped aggregate. Shares of the total (``pct``) are computed by
a window over the *aggregated* result only, whose size is bounded by the number
of distinct values of a coded column, never by users or events. Rounding is half
up and exact (see ``readerscope.functions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerscope import schemas
from readerscope.functions import mean_rounded, pct_of
from readerscope.operators.features import distinct_events


def share_of_total(grouped: DataFrame, count_col: str, pct_col: str = "pct", scale: int = 1) -> DataFrame:
    """Add each group's count as a percent of all rows, rounded half up.

    Only for small aggregated frames: the unpartitioned window gathers the groups.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(pct_col, pct_of(F.col(count_col), total, scale))


def bucket_label(value: Column, edges: list[tuple[str, Column]], default: str) -> Column:
    """First-match bucketing: ``edges`` are (label, condition) pairs in priority order."""
    expr = F.lit(default)
    for label, cond in reversed(edges):
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def union_labelled(frames: list[tuple[str, DataFrame]], label_col: str) -> DataFrame:
    """``UNION ALL`` of results, each tagged with its source name in ``label_col``."""
    out = None
    for name, df in frames:
        tagged = df.select(F.lit(name).alias(label_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Sort and limit (planned as a per-partition top-k plus a final merge of k rows each)."""
    return df.orderBy(*order).limit(k)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of every stored table, copies included."""
    return union_labelled([(n, df.agg(F.count(F.lit(1)).alias("row_count"))) for n, df in tables.items()],
                          "table_name")


def user_summary(users: DataFrame) -> DataFrame:
    """One-row profile of the user table."""
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.countDistinct("email").alias("unique_emails"),
        mean_rounded("account_age_days", 0, 0).cast("bigint").alias("avg_account_age_days"),
        F.min(F.to_date("created_at")).alias("earliest_signup"),
        F.max(F.to_date("created_at")).alias("latest_signup"),
        F.count_if(F.col("is_registered")).alias("registered_users"),
    )


def event_breakdown(web_events: DataFrame) -> DataFrame:
    """Web events by event name: count, distinct anonymous visitors, share."""
    ev = distinct_events(web_events.select("event_id", "event_name", "user_pseudo_id"))
    g = ev.groupBy("event_name").agg(F.count(F.lit(1)).alias("event_count"),
                                     F.countDistinct("user_pseudo_id").alias("unique_users"))
    return share_of_total(g, "event_count").orderBy(F.desc("event_count"), "event_name")


def device_split(web_events: DataFrame) -> DataFrame:
    """Web events by device category as stored (null and case variants are their own groups)."""
    ev = distinct_events(web_events.select("event_id", "device_category", "user_pseudo_id"))
    g = ev.groupBy("device_category").agg(F.count(F.lit(1)).alias("events"),
                                          F.countDistinct("user_pseudo_id").alias("unique_users"))
    return share_of_total(g, "events").orderBy(F.desc("events"), "device_category")


def page_category_split(web_events: DataFrame) -> DataFrame:
    """Web events by page category with share."""
    ev = distinct_events(web_events.select("event_id", "page_category"))
    g = ev.groupBy("page_category").agg(F.count(F.lit(1)).alias("events"))
    return share_of_total(g, "events").orderBy(F.desc("events"), "page_category")


EVENTS_PER_VISITOR_BUCKETS = ("0-49", "50-99", "100-199", "200-499", "500+")


def events_per_user_histogram(web_events: DataFrame) -> DataFrame:
    """Anonymous visitors by the number of web events each produced, in fixed buckets."""
    ev = distinct_events(web_events.select("event_id", "user_pseudo_id"))
    per = ev.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    label = bucket_label(n, [("0-49", n < 50), ("50-99", n < 100), ("100-199", n < 200), ("200-499", n < 500)],
                         "500+")
    order = F.when(n < 50, 1).when(n < 100, 2).when(n < 200, 3).when(n < 500, 4).otherwise(5)
    return (per.groupBy(label.alias("events_bucket")).agg(F.count(F.lit(1)).alias("user_count"),
                                                          F.min(order).alias("_o"))
            .orderBy("_o").drop("_o"))


def subscription_summary(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions by status and plan."""
    return (subscriptions.groupBy("status", "plan_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        mean_rounded("amount", 2, 2).alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        mean_rounded("billing_cycle_count", 0, 0).cast("bigint").alias("avg_billing_cycles"),
    ).orderBy(F.desc("subscriptions"), "status", "plan_id"))


def payment_method_split(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions by payment method with share."""
    g = subscriptions.groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(g, "count").orderBy(F.desc("count"), "payment_method")


def email_tier_summary(newsletter: DataFrame) -> DataFrame:
    """Email profiles by stored engagement tier, ordered by mean open rate."""
    return (newsletter.groupBy("engagement_tier").agg(
        F.count(F.lit(1)).alias("users"),
        mean_rounded("open_rate", 4, 3).alias("avg_open_rate"),
        mean_rounded("click_through_rate", 4, 3).alias("avg_click_rate"),
        mean_rounded("newsletter_count", 0, 0).cast("bigint").alias("avg_newsletters_subscribed"),
    ).orderBy(F.desc_nulls_first("avg_open_rate"), "engagement_tier"))


NEWSLETTER_POPULARITY_COLUMNS = (
    ("sports_alerts", "nl_sports_alerts"), ("morning_report", "nl_morning_report"),
    ("page_six", "nl_page_six_daily"), ("celebrity_news", "nl_celebrity_news"),
    ("evening_update", "nl_evening_update"), ("post_opinion", "nl_post_opinion"),
    ("breaking_news", "nl_breaking_news"), ("real_estate", "nl_real_estate"),
    ("tech_news", "nl_tech_news"), ("lifestyle_weekly", "nl_lifestyle_weekly"),
)


def newsletter_popularity(newsletter: DataFrame) -> DataFrame:
    """One row with the subscriber count of each of the ten newsletters."""
    return newsletter.agg(*[F.count_if(F.col(flag)).alias(name) for name, flag in NEWSLETTER_POPULARITY_COLUMNS])


def push_platform_summary(push: DataFrame) -> DataFrame:
    """Push subscribers by platform: count, share, active count and mean opens."""
    g = push.groupBy("platform").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("push_is_active")).alias("active"),
        mean_rounded("push_open_count", 0, 1).alias("avg_push_open_count"),
    )
    return share_of_total(g, "subscribers").select("platform", "subscribers", "pct", "active",
                                                   "avg_push_open_count").orderBy(F.desc("subscribers"),
                                                                                  "platform")


def social_breakdown(social_events: DataFrame) -> DataFrame:
    """Social engagement events by type: count, distinct users, share."""
    g = social_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"),
                                                F.countDistinct("user_id").alias("unique_users"))
    return share_of_total(g, "event_count").orderBy(F.desc("event_count"), "event_type")


def social_per_user_summary(social_events: DataFrame) -> DataFrame:
    """Engaged users, mean and maximum events per user (an aggregate of an aggregate)."""
    per = social_events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.count(F.lit(1)).alias("engaged_users"),
        mean_rounded("n", 0, 0).cast("bigint").alias("avg_events_per_user"),
        F.max("n").alias("max_events_per_user"),
    )


def commerce_by_category(affiliate_clicks: DataFrame) -> DataFrame:
    """Affiliate clicks by product category."""
    return (affiliate_clicks.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("user_id").alias("unique_users"),
        mean_rounded("transaction_amount", 2, 2).alias("avg_revenue"),
        F.count_if(F.col("converted")).alias("conversions"),
    ).withColumn("conversion_rate_pct", pct_of(F.col("conversions"), F.col("clicks")))
        .orderBy(F.desc("clicks"), "product_category"))


def demographic_crosstab(demographics: DataFrame) -> DataFrame:
    """Demographic rows by age and income band, excluded and unmatched rows included."""
    g = demographics.groupBy("age_range", "income_range").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("has_children")).alias("has_children_count"))
    return (share_of_total(g, "users").select("age_range", "income_range", "users", "pct", "has_children_count")
            .orderBy(F.desc("users"), "age_range", "income_range"))


def match_confidence_histogram(demographics: DataFrame) -> DataFrame:
    """Demographic rows in three confidence bands with share, ordered by label."""
    c = F.col("match_confidence")
    label = bucket_label(c, [("0.90-1.00 (high)", c >= F.lit(0.90).cast("decimal(4,3)")),
                             ("0.70-0.89 (above threshold)", c >= F.lit(0.70).cast("decimal(4,3)"))],
                         "below 0.70 (excluded from ML)")
    g = demographics.groupBy(label.alias("confidence_bucket")).agg(F.count(F.lit(1)).alias("records"))
    return share_of_total(g, "records").orderBy("confidence_bucket")


def persona_distribution(features: DataFrame) -> DataFrame:
    """Users per persona label, null forming its own group, with share."""
    g = features.groupBy("persona_label").agg(F.count(F.lit(1)).alias("users"))
    return share_of_total(g, "users").orderBy(F.desc("users"), "persona_label")


def feature_coverage(features: DataFrame) -> DataFrame:
    """Percent of users with a non-zero signal from each source block."""
    rows = F.count(F.lit(1))

    def pct(cond: Column) -> Column:
        return pct_of(F.count_if(cond), rows)

    return features.agg(
        pct(F.col("total_sessions") > 0).alias("web_pct"),
        pct(F.col("has_subscription")).alias("subscription_pct"),
        pct(F.col("open_rate") > 0).alias("email_pct"),
        pct(F.col("total_comments") > 0).alias("social_pct"),
        pct(F.col("total_affiliate_clicks") > 0).alias("commerce_pct"),
        pct(F.col("age_score") > 0).alias("demographic_pct"),
    )


def bounce_histogram(features: DataFrame) -> DataFrame:
    """Users in six bounce-rate bands with share, ordered by the band's lowest rate."""
    b = F.col("bounce_rate")
    label = bucket_label(b, [("0.00 (no bounce)", b == 0), ("0.01-0.19 (low)", b < 0.20),
                             ("0.20-0.39 (moderate)", b < 0.40), ("0.40-0.59 (average)", b < 0.60),
                             ("0.60-0.79 (high)", b < 0.80)], "0.80-1.00 (very high)")
    g = features.groupBy(label.alias("bounce_bucket")).agg(F.count(F.lit(1)).alias("users"),
                                                           F.min("bounce_rate").alias("_lo"))
    return share_of_total(g, "users").orderBy(F.asc_nulls_last("_lo")).select("bounce_bucket", "users", "pct")


_SCORES = (("sub", "subscription_propensity_score"), ("churn", "churn_propensity_score"),
           ("commerce", "commerce_propensity_score"))


def propensity_summary(features: DataFrame) -> DataFrame:
    """Minimum, mean and maximum of the three propensity scores, three decimals."""
    aggs = []
    for short, col in _SCORES:
        aggs += [F.round(F.min(col), 3).cast("double").alias(f"{short}_min"),
                 mean_rounded(col, 4, 3).alias(f"{short}_avg"),
                 F.round(F.max(col), 3).cast("double").alias(f"{short}_max")]
    return features.agg(*aggs)


def affinity_summary(features: DataFrame) -> DataFrame:
    """Mean of each content-affinity ratio, three decimals."""
    return features.agg(*[mean_rounded(f"ratio_{c}", 4, 3).alias(f"avg_{c}") for c in schemas.AFFINITY_CATEGORIES])


def propensity_by_persona(features: DataFrame) -> DataFrame:
    """Per persona: users and mean scores, by subscription score descending (nulls first)."""
    return (features.groupBy("persona_label").agg(
        F.count(F.lit(1)).alias("users"),
        mean_rounded("subscription_propensity_score", 4, 3).alias("avg_sub"),
        mean_rounded("churn_propensity_score", 4, 3).alias("avg_churn"),
        mean_rounded("commerce_propensity_score", 4, 3).alias("avg_commerce"),
    ).orderBy(F.desc_nulls_first("avg_sub"), F.asc_nulls_first("persona_label")))


def top_users_in_persona(features: DataFrame, label: str = "loyalist", n: int = 10) -> DataFrame:
    """The ``n`` users of a persona with the most sessions, ties by smaller user id."""
    cols = ["user_id", "total_sessions", "open_rate", "total_billing_cycles", "subscription_propensity_score",
            "persona_label"]
    return top_k(features.filter(F.col("persona_label") == label).select(*cols),
                 [F.desc_nulls_last("total_sessions"), F.asc("user_id")], n)


def persona_profile(features: DataFrame) -> DataFrame:
    """Per persona: mean sports and celebrity shares, comments, conversion and bounce."""
    return (features.groupBy("persona_label").agg(
        mean_rounded("ratio_sports", 4, 3).alias("avg_ratio_sports"),
        mean_rounded("ratio_celebrity", 4, 3).alias("avg_ratio_celebrity"),
        mean_rounded("total_comments", 0, 1).alias("avg_comments"),
        mean_rounded("conversion_rate", 4, 3).alias("avg_conversion"),
        mean_rounded("bounce_rate", 4, 3).alias("avg_bounce"),
    ).orderBy(F.asc_nulls_first("persona_label")))


def top_events(web_events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent event names with their distinct anonymous visitors."""
    ev = distinct_events(web_events.select("event_id", "event_name", "user_pseudo_id"))
    g = ev.groupBy("event_name").agg(F.count(F.lit(1)).alias("event_count"),
                                     F.countDistinct("user_pseudo_id").alias("unique_users"))
    return top_k(g, [F.desc("event_count"), F.asc("event_name")], n)


def approx_event_reach(web_events: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Daily reach per (event date, page category) with approximate distinct counts.

    HyperLogLog++ sketches (``approx_count_distinct``) keep memory per group fixed
    however many visitors a day has. Groups whose estimate is below
    ``exact_below`` are recounted exactly from their own rows only, so small groups
    carry no estimation error; those rows are a bounded fraction of the data.
    """
    keys = ["event_date", "page_category"]
    ev = distinct_events(web_events.select("event_id", "event_date", "page_category", "user_pseudo_id",
                                           "user_id"))
    est = ev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("visitors_est"),
        F.approx_count_distinct("user_id", rsd).alias("users_est"),
    )
    small = est.filter((F.col("visitors_est") < exact_below) | (F.col("users_est") < exact_below)).select(
        F.col("event_date").alias("s_date"), F.col("page_category").alias("s_cat"))

    def on(a: DataFrame, b_date: str, b_cat: str) -> Column:
        return (a["event_date"] == F.col(b_date)) & a["page_category"].eqNullSafe(F.col(b_cat))

    exact = (ev.join(small, on(ev, "s_date", "s_cat"), "left_semi")
             .groupBy(*keys).agg(F.countDistinct("user_pseudo_id").alias("visitors_exact"),
                                 F.countDistinct("user_id").alias("users_exact"))
             .select(F.col("event_date").alias("x_date"), F.col("page_category").alias("x_cat"),
                     "visitors_exact", "users_exact"))
    out = est.join(exact, on(est, "x_date", "x_cat"), "left")
    return out.select(
        "event_date", "page_category", "events",
        F.coalesce(F.col("visitors_exact"), F.col("visitors_est")).cast("bigint").alias("visitors"),
        F.coalesce(F.col("users_exact"), F.col("users_est")).cast("bigint").alias("users"),
    )


ORPHAN_SOURCES = ("subscriptions", "newsletter", "push_subscribers", "social_events", "affiliate_clicks",
                  "demographics", "feature_store")


def orphan_report(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table, rows whose user id is in no users row; a null user id is an orphan."""
    known = users.select("user_id")
    frames = []
    for name in ORPHAN_SOURCES:
        rows = tables[name].select("user_id").join(known, "user_id", "left_anti")
        frames.append((name, rows.agg(F.count(F.lit(1)).alias("orphan_rows"))))
    return union_labelled(frames, "source")


def weekly_active_readers(web_events: DataFrame) -> DataFrame:
    """Signed-in users and anonymous visitors per week (weeks start on Monday).

    A signed-in user is new in the week of their first signed-in event and
    returning in later weeks. Distinct counts are exact; each (week, user) pair
    is first reduced to one row, so a heavy user never weighs more than one row.
    """
    week = F.date_trunc("week", F.col("event_date")).cast("date")
    ev = web_events.select(week.alias("week_start"), "user_id", "user_pseudo_id")
    first = (ev.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("week_start").alias("first_week")))
    user_weeks = (ev.filter(F.col("user_id").isNotNull()).select("week_start", "user_id").distinct()
                  .join(first, "user_id")
                  .groupBy("week_start").agg(F.count(F.lit(1)).alias("signed_in_users"),
                                             F.count_if(F.col("week_start") == F.col("first_week"))
                                             .alias("new_users")))
    visitors = ev.groupBy("week_start").agg(F.countDistinct("user_pseudo_id").alias("visitors"))
    out = visitors.join(user_weeks, "week_start", "left")
    return out.select(
        "week_start", "visitors",
        F.coalesce("signed_in_users", F.lit(0)).alias("signed_in_users"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        (F.coalesce("signed_in_users", F.lit(0)) - F.coalesce("new_users", F.lit(0))).alias("returning_users"),
    ).orderBy("week_start")


def persona_transitions(previous: DataFrame, current: DataFrame, previous_label: Column | None = None,
                        current_label: Column | None = None) -> DataFrame:
    """Users per (previous persona, current persona) pair, over users labelled in both runs."""
    prev = previous.select("user_id", (previous_label if previous_label is not None else F.col("persona_label"))
                           .alias("previous_label"))
    cur = current.select("user_id", (current_label if current_label is not None else F.col("persona_label"))
                         .alias("current_label"))
    j = prev.join(cur, "user_id").filter(F.col("previous_label").isNotNull() & F.col("current_label").isNotNull())
    return (j.groupBy("previous_label", "current_label").agg(F.count(F.lit(1)).alias("users"))
            .orderBy("previous_label", F.desc("users"), "current_label"))


def subscriber_engagement(features: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Mean reading, email and commerce activity of the users holding each (status, plan).

    A user with several subscriptions counts once in each (status, plan) pair they
    hold. Means are rounded half up: sessions, clicks and recency to 1 decimal,
    open rate to 3.
    """
    holders = subscriptions.select("user_id", "status", "plan_id").filter(F.col("user_id").isNotNull()).distinct()
    j = holders.join(features.select("user_id", "total_sessions", "open_rate", "total_affiliate_clicks",
                                     "days_since_last_visit"), "user_id")
    return (j.groupBy("status", "plan_id").agg(
        F.count(F.lit(1)).alias("subscribers"),
        mean_rounded("total_sessions", 0, 1).alias("avg_sessions"),
        mean_rounded("open_rate", 4, 3).alias("avg_open_rate"),
        mean_rounded("total_affiliate_clicks", 0, 1).alias("avg_affiliate_clicks"),
        mean_rounded("days_since_last_visit", 0, 1).alias("avg_days_since_last_visit"),
    ).orderBy("status", "plan_id"))
