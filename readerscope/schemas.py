"""One registry of table schemas, keys, domains and the feature lists.

Schemas are declared, never inferred. Timestamps are ``TIMESTAMP_NTZ`` (UTC wall
clock); ids are ``BIGINT`` except the string ids the source systems issue.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "users": (
        "user_id BIGINT, email STRING, hashed_email STRING, first_name STRING, last_name STRING, "
        "account_age_days INT, is_registered BOOLEAN, registration_date TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "web_events": (
        "event_id STRING, user_id BIGINT, user_pseudo_id STRING, event_name STRING, event_date DATE, "
        "event_timestamp TIMESTAMP_NTZ, session_id STRING, device_category STRING, page_category STRING, "
        "page_path STRING, engagement_time_msec INT, is_bounce BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "identity_bridge": (
        "bridge_id BIGINT, user_pseudo_id STRING, user_id BIGINT, first_seen_at TIMESTAMP_NTZ, "
        "last_seen_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "subscriptions": (
        "subscription_id BIGINT, user_id BIGINT, billing_customer_id STRING, plan_id STRING, status STRING, "
        "amount DECIMAL(10,2), currency STRING, billing_cycle_count INT, next_billing_date DATE, "
        "started_at TIMESTAMP_NTZ, canceled_at TIMESTAMP_NTZ, payment_method STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "subscription_updates": (
        "change_id BIGINT, subscription_id BIGINT, user_id BIGINT, plan_id STRING, status STRING, "
        "amount DECIMAL(10,2), billing_cycle_count INT, next_billing_date DATE, started_at TIMESTAMP_NTZ, "
        "canceled_at TIMESTAMP_NTZ, payment_method STRING, updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "newsletter": (
        "record_id BIGINT, user_id BIGINT, email STRING, newsletter_count SMALLINT, open_rate DECIMAL(5,4), "
        "click_through_rate DECIMAL(5,4), email_engagement_score SMALLINT, engagement_tier STRING, "
        "subscribed_newsletters STRING, nl_sports_alerts BOOLEAN, nl_morning_report BOOLEAN, "
        "nl_page_six_daily BOOLEAN, nl_celebrity_news BOOLEAN, nl_evening_update BOOLEAN, "
        "nl_post_opinion BOOLEAN, nl_breaking_news BOOLEAN, nl_real_estate BOOLEAN, nl_tech_news BOOLEAN, "
        "nl_lifestyle_weekly BOOLEAN, last_synced_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "push_subscribers": (
        "subscriber_id BIGINT, user_id BIGINT, external_id STRING, platform STRING, push_opted_in BOOLEAN, "
        "push_is_active BOOLEAN, opted_in_at TIMESTAMP_NTZ, opted_out_at TIMESTAMP_NTZ, "
        "last_push_sent_at TIMESTAMP_NTZ, push_open_count INT, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "social_events": (
        "engagement_id BIGINT, user_id BIGINT, event_type STRING, content_id STRING, content_category STRING, "
        "engaged_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ"
    ),
    "affiliate_clicks": (
        "click_id BIGINT, user_id BIGINT, advertiser_id STRING, product_category STRING, "
        "click_timestamp TIMESTAMP_NTZ, converted BOOLEAN, transaction_id STRING, "
        "transaction_amount DECIMAL(10,2), created_at TIMESTAMP_NTZ"
    ),
    "demographics": (
        "demo_id BIGINT, user_id BIGINT, hashed_email STRING, match_confidence DECIMAL(4,3), excluded BOOLEAN, "
        "age_range STRING, gender STRING, income_range STRING, has_children BOOLEAN, home_ownership STRING, "
        "education STRING, address_state STRING, address_zip STRING, match_date DATE, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "feature_store": (
        "user_id BIGINT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, is_new_user BOOLEAN, "
        "total_sessions INT, total_pageviews INT, active_days INT, avg_session_duration DECIMAL(10,2), "
        "avg_pages_per_session DECIMAL(8,4), bounce_rate DECIMAL(5,4), mobile_ratio DECIMAL(5,4), "
        "desktop_ratio DECIMAL(5,4), pageviews_per_session DECIMAL(8,4), days_since_last_visit INT, "
        "account_age_days INT, ratio_sports DECIMAL(5,4), ratio_entertainment DECIMAL(5,4), "
        "ratio_celebrity DECIMAL(5,4), ratio_shopping DECIMAL(5,4), ratio_opinion DECIMAL(5,4), "
        "ratio_world_news DECIMAL(5,4), ratio_business DECIMAL(5,4), ratio_lifestyle DECIMAL(5,4), "
        "has_subscription BOOLEAN, subscription_amount DECIMAL(10,2), total_billing_cycles INT, "
        "days_until_renewal INT, newsletter_count SMALLINT, open_rate DECIMAL(5,4), "
        "click_through_rate DECIMAL(5,4), email_engagement_score SMALLINT, nl_sports_alerts BOOLEAN, "
        "nl_morning_report BOOLEAN, nl_page_six_daily BOOLEAN, nl_celebrity_news BOOLEAN, "
        "nl_evening_update BOOLEAN, nl_post_opinion BOOLEAN, nl_breaking_news BOOLEAN, "
        "nl_real_estate BOOLEAN, nl_tech_news BOOLEAN, nl_lifestyle_weekly BOOLEAN, total_comments INT, "
        "total_likes_given INT, total_shares INT, social_engagement_score INT, total_affiliate_clicks INT, "
        "total_transactions INT, total_revenue_generated DECIMAL(12,2), conversion_rate DECIMAL(5,4), "
        "avg_transaction_value DECIMAL(10,2), unique_advertisers_clicked INT, age_score SMALLINT, "
        "income_score SMALLINT, has_children BOOLEAN, persona_label STRING, cluster_id SMALLINT, "
        "algorithm_used STRING, cluster_score DECIMAL(6,4), last_updated TIMESTAMP_NTZ, "
        "subscription_propensity_score DECIMAL(6,4), churn_propensity_score DECIMAL(6,4), "
        "commerce_propensity_score DECIMAL(6,4), soft_persona_scores STRING, cluster_top_features STRING"
    ),
}

TABLES = tuple(SCHEMAS)

# Source tables (everything except the feature output).
SOURCE_TABLES = tuple(t for t in TABLES if t != "feature_store")


def columns(table: str) -> list[str]:
    """Column names of a table in declared order."""
    return list(column_types(table))


def column_types(table: str) -> dict[str, str]:
    """Column name to declared SQL type."""
    out = {}
    depth = 0
    field: list[str] = []
    for ch in SCHEMAS[table] + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            text = "".join(field).strip()
            col, typ = text.split(" ", 1)
            out[col] = typ
            field = []
        else:
            field.append(ch)
    return out


# Primary key (the first column) of each table. Event and change feeds repeat
# their key only in delivered copies.
PRIMARY_KEYS = {
    "users": "user_id",
    "web_events": "event_id",
    "identity_bridge": "bridge_id",
    "subscriptions": "subscription_id",
    "subscription_updates": "change_id",
    "newsletter": "record_id",
    "push_subscribers": "subscriber_id",
    "social_events": "engagement_id",
    "affiliate_clicks": "click_id",
    "demographics": "demo_id",
    "feature_store": "user_id",
}

# The fifteen primary and unique keys of the schema.
UNIQUE_KEYS = (
    ("users", "user_id"),
    ("users", "email"),
    ("web_events", "event_id"),
    ("identity_bridge", "bridge_id"),
    ("identity_bridge", "user_pseudo_id"),
    ("subscriptions", "subscription_id"),
    ("subscriptions", "billing_customer_id"),
    ("newsletter", "record_id"),
    ("push_subscribers", "subscriber_id"),
    ("push_subscribers", "external_id"),
    ("social_events", "engagement_id"),
    ("affiliate_clicks", "click_id"),
    ("demographics", "demo_id"),
    ("demographics", "user_id"),
    ("feature_store", "user_id"),
)

# Declared NOT NULL columns of each source table.
NOT_NULL = {
    "users": ("user_id", "email", "account_age_days", "is_registered", "registration_date", "created_at",
              "updated_at"),
    "web_events": ("event_id", "user_pseudo_id", "event_name", "event_date", "event_timestamp",
                   "engagement_time_msec", "is_bounce", "created_at"),
    "identity_bridge": ("bridge_id", "user_pseudo_id", "user_id", "first_seen_at", "last_seen_at", "created_at",
                        "updated_at"),
    "subscriptions": ("subscription_id", "user_id", "billing_customer_id", "plan_id", "status", "amount",
                      "currency", "billing_cycle_count", "started_at", "created_at", "updated_at"),
    "subscription_updates": ("change_id", "subscription_id", "user_id", "plan_id", "status", "amount",
                             "billing_cycle_count", "started_at", "updated_at", "received_at"),
    "newsletter": ("record_id", "email", "newsletter_count", "open_rate", "click_through_rate",
                   "email_engagement_score", "nl_sports_alerts", "nl_morning_report", "nl_page_six_daily",
                   "nl_celebrity_news", "nl_evening_update", "nl_post_opinion", "nl_breaking_news",
                   "nl_real_estate", "nl_tech_news", "nl_lifestyle_weekly", "created_at", "updated_at"),
    "push_subscribers": ("subscriber_id", "user_id", "external_id", "platform", "push_opted_in",
                         "push_is_active", "opted_in_at", "push_open_count", "created_at", "updated_at"),
    "social_events": ("engagement_id", "user_id", "event_type", "engaged_at", "created_at"),
    "affiliate_clicks": ("click_id", "user_id", "advertiser_id", "click_timestamp", "converted", "created_at"),
    "demographics": ("demo_id", "hashed_email", "match_confidence", "excluded", "match_date", "created_at",
                     "updated_at"),
}

# Allowed values of the coded columns (exact, case- and blank-sensitive).
DOMAINS = {
    ("web_events", "device_category"): ("desktop", "mobile", "tablet"),
    ("web_events", "page_category"): ("sports", "entertainment", "celebrity", "business", "lifestyle",
                                      "world_news", "opinion", "shopping", "us_news", "page_six"),
    ("subscriptions", "plan_id"): ("sports_plus", "home_delivery", "digital_all_access"),
    ("subscriptions", "status"): ("active", "canceled", "past_due"),
    ("subscriptions", "payment_method"): ("credit_card", "paypal"),
    ("newsletter", "engagement_tier"): ("low", "medium", "high"),
    ("push_subscribers", "platform"): ("web_desktop", "web_mobile", "ios", "android"),
    ("social_events", "event_type"): ("comment", "like", "share"),
    ("affiliate_clicks", "product_category"): ("electronics", "fashion", "home", "beauty", "sports_gear", "books",
                                               "travel"),
    ("demographics", "age_range"): ("age_18_24", "age_25_34", "age_35_44", "age_45_54", "age_55_64",
                                    "age_65_plus"),
    ("demographics", "gender"): ("m", "f", "non_binary", "unknown"),
    ("demographics", "income_range"): ("lt_30k", "range_30_50k", "range_50_75k", "range_75_100k",
                                       "range_100_150k", "gt_150k"),
    ("demographics", "home_ownership"): ("owner", "renter", "unknown"),
    ("demographics", "education"): ("high_school", "some_college", "bachelors", "graduate"),
    ("feature_store", "algorithm_used"): ("kmeans", "bisecting_kmeans", "gmm", "hdbscan", "ensemble"),
}

# Maximum string lengths enforced before a write.
MAX_LENGTHS = {
    "users": {"email": 254},
    "web_events": {"event_id": 100, "user_pseudo_id": 64, "event_name": 100, "session_id": 64,
                   "device_category": 50, "page_category": 50},
    "identity_bridge": {"user_pseudo_id": 64},
    "subscriptions": {"billing_customer_id": 100, "currency": 3},
    "newsletter": {"email": 254},
    "push_subscribers": {"external_id": 100},
    "social_events": {"content_id": 100, "content_category": 50},
    "affiliate_clicks": {"advertiser_id": 100, "product_category": 50, "transaction_id": 100},
    "demographics": {"address_state": 2},
}

# Tables whose user_id must exist in users when non-null.
USER_REFERENCES = ("web_events", "identity_bridge", "subscriptions", "subscription_updates", "newsletter",
                   "push_subscribers", "social_events", "affiliate_clicks", "demographics")

# On deleting a user: drop dependent rows here ...
DELETE_CASCADE = ("users", "identity_bridge", "subscriptions", "subscription_updates", "push_subscribers",
                  "social_events", "affiliate_clicks", "demographics", "feature_store")
# ... and blank the user id here, keeping the row.
DELETE_SET_NULL = ("web_events", "newsletter")

# Content categories with an affinity ratio, in feature order.
AFFINITY_CATEGORIES = ("sports", "entertainment", "celebrity", "shopping", "opinion", "world_news", "business",
                       "lifestyle")

# Newsletter flags: the six that feed the model, then the other four.
ML_NEWSLETTER_FLAGS = ("nl_sports_alerts", "nl_morning_report", "nl_page_six_daily", "nl_celebrity_news",
                       "nl_evening_update", "nl_post_opinion")
OTHER_NEWSLETTER_FLAGS = ("nl_breaking_news", "nl_real_estate", "nl_tech_news", "nl_lifestyle_weekly")
NEWSLETTER_FLAGS = ML_NEWSLETTER_FLAGS + OTHER_NEWSLETTER_FLAGS

# Ordinal bands, ascending: position + 1 is the score.
AGE_BANDS = ("age_18_24", "age_25_34", "age_35_44", "age_45_54", "age_55_64", "age_65_plus")
INCOME_BANDS = ("lt_30k", "range_30_50k", "range_50_75k", "range_75_100k", "range_100_150k", "gt_150k")

# The 46 model features in vector order.
MODEL_FEATURES = (
    "total_sessions", "total_pageviews", "active_days", "avg_session_duration", "avg_pages_per_session",
    "bounce_rate", "mobile_ratio", "desktop_ratio", "pageviews_per_session", "days_since_last_visit",
    "account_age_days",
    "ratio_sports", "ratio_entertainment", "ratio_celebrity", "ratio_shopping", "ratio_opinion",
    "ratio_world_news", "ratio_business", "ratio_lifestyle",
    "has_subscription", "subscription_amount", "total_billing_cycles", "days_until_renewal",
    "newsletter_count", "open_rate", "click_through_rate", "email_engagement_score",
    "nl_sports_alerts", "nl_morning_report", "nl_page_six_daily", "nl_celebrity_news", "nl_evening_update",
    "nl_post_opinion",
    "total_comments", "total_likes_given", "total_shares", "social_engagement_score",
    "total_affiliate_clicks", "total_transactions", "total_revenue_generated", "conversion_rate",
    "avg_transaction_value", "unique_advertisers_clicked",
    "age_score", "income_score", "has_children",
)

# Count features compressed with ln(1 + x) in the model matrix.
LOG_FEATURES = ("total_sessions", "total_pageviews", "total_affiliate_clicks", "total_comments")

# The ten model output columns of the feature table.
MODEL_OUTPUTS = ("persona_label", "cluster_id", "algorithm_used", "cluster_score", "last_updated",
                 "subscription_propensity_score", "churn_propensity_score", "commerce_propensity_score",
                 "soft_persona_scores", "cluster_top_features")
