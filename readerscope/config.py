"""Parameters with their default values.

The values below are the pipeline's configured defaults: thresholds, weights and
rule tables. Operators take them as arguments so a tenant can override them.
"""

from __future__ import annotations

import datetime as _dt

# The day a weekly build is computed for ("today" for recency and tenure).
AS_OF = _dt.date(2026, 6, 1)

# Recency given to users without any web event.
NO_VISIT_DAYS = 365

# Email engagement tiers: open rate below LOW is low, below HIGH is medium.
EMAIL_TIER_LOW = 0.15
EMAIL_TIER_HIGH = 0.35

# Demographic matches below this confidence are excluded from modelling.
MIN_MATCH_CONFIDENCE = "0.700"

# Users with at least this many sessions are clustered; the rest get cold-start labels.
MIN_SESSIONS_FOR_CLUSTERING = 5

# Per-feature non-null coverage a built feature table must reach.
MIN_FEATURE_COVERAGE = 0.95

# Expected rows per user of each source table, and the allowed absolute deviation.
SOURCE_COVERAGE_TARGETS = (
    ("users", 1.0),
    ("identity_bridge", 0.95),
    ("subscriptions", 0.10),
    ("newsletter", 1.0),
    ("push_subscribers", 0.35),
    ("demographics", 0.70),
    ("feature_store", 1.0),
)
SOURCE_COVERAGE_TOLERANCE = 0.02

# Alert thresholds for distinct-user coverage.
MIN_WEB_COVERAGE = 0.90
MIN_DEMOGRAPHIC_COVERAGE = 0.60

# Event volume must lie between these multiples of the covered users.
EVENT_VOLUME_LOW = 5
EVENT_VOLUME_HIGH = 500
EVENT_VOLUME_USER_COVERAGE = "0.95"

# Drift limits.
MAX_ROW_COUNT_DEVIATION = 0.20
MAX_PERSONA_DRIFT = 0.30
MAX_FEATURE_DRIFT = 0.20
MAX_DRIFTED_FEATURES = 3

# Model gate.
MIN_SILHOUETTE = 0.30
MAX_SILHOUETTE_CHANGE = 0.05
MIN_STABILITY = 0.80
MIN_CLUSTER_SHARE = 0.005
SILHOUETTE_SAMPLE = 50_000

# Model selection weights and sweep.
SELECTION_WEIGHTS = {"silhouette": 0.40, "interpretability": 0.40, "stability": 0.20}
K_RANGE = tuple(range(5, 16))
DEFAULT_K = 9
SEED = 42

# Streaming lateness limit, in days.
LATENESS_DAYS = 7

# Cache entries expire after one week.
CACHE_TTL_SECONDS = 604_800

# Persona cohort weights (they sum to 1.009 and are normalised before use).
PERSONA_WEIGHTS = (
    ("low_engager", 0.506),
    ("casual_reader", 0.154),
    ("sports_focused", 0.101),
    ("celebrity_entertainment", 0.097),
    ("social_engager", 0.077),
    ("occasional_buyer", 0.029),
    ("subscription_focused", 0.028),
    ("loyalist", 0.011),
    ("high_value_shopper", 0.006),
)

# Priority strata of the subscription sample and the share taken from each.
SUBSCRIPTION_SAMPLE_RATES = (("loyalist", 0.97), ("subscription_focused", 0.72))

# Push platform weights per persona (web_desktop, web_mobile, ios, android).
PUSH_PLATFORMS = ("web_desktop", "web_mobile", "ios", "android")
PUSH_PLATFORM_WEIGHTS = {
    "loyalist": (0.35, 0.25, 0.30, 0.10),
    "sports_focused": (0.35, 0.25, 0.30, 0.10),
    "social_engager": (0.20, 0.45, 0.20, 0.15),
    "celebrity_entertainment": (0.20, 0.45, 0.20, 0.15),
}
PUSH_PLATFORM_DEFAULT_WEIGHTS = (0.30, 0.35, 0.20, 0.15)

# Persona naming rules in priority order: label, top feature, supporting features.
PERSONA_RULES = (
    ("sports_focused", "ratio_sports", ("nl_sports_alerts",)),
    ("social_engager", "total_comments", ("total_likes_given", "total_shares")),
    ("high_value_shopper", "conversion_rate", ("avg_transaction_value", "total_affiliate_clicks")),
    ("loyalist", "total_billing_cycles", ("account_age_days", "open_rate")),
    ("subscription_focused", "newsletter_count", ("open_rate", "click_through_rate")),
    ("celebrity_entertainment", "ratio_celebrity", ("ratio_entertainment", "total_shares")),
    ("low_engager", "bounce_rate", ("days_since_last_visit",)),
    ("occasional_buyer", "ratio_shopping", ("total_affiliate_clicks",)),
)
DEFAULT_PERSONA = "casual_reader"
TOP_FEATURES = 5

# Cold-start rules, first match wins: label and condition over the feature row.
COLD_START_RULES = (
    ("sports_cold_start", "ratio_sports > 0.50"),
    ("celebrity_cold_start", "ratio_celebrity + ratio_entertainment > 0.50"),
    ("subscription_cold_start", "has_subscription"),
    ("newsletter_cold_start", "newsletter_count > 0"),
)
COLD_START_DEFAULT = "new_user"

# Propensity weights: feature z-scores (negative weight means "inverted") and
# the weight of the distance to a named persona centroid.
SUBSCRIPTION_PROPENSITY = {
    "features": (("newsletter_count", 0.30), ("open_rate", 0.25), ("days_since_last_visit", -0.25)),
    "persona": ("subscription_focused", -0.20),
}
CHURN_PROPENSITY = {
    "features": (("days_since_last_visit", 0.40), ("bounce_rate", 0.30), ("total_billing_cycles", -0.30)),
    "persona": None,
}
COMMERCE_PROPENSITY = {
    "features": (("ratio_shopping", 0.35), ("total_affiliate_clicks", 0.30)),
    "persona": ("high_value_shopper", -0.35),
}
