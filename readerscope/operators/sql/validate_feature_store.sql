-- Quality gate of the stored feature table: row count, per-feature coverage, per-source coverage.
WITH u AS (SELECT COUNT(*) AS u FROM users),
counts AS (SELECT COUNT(COLUMNS(lambda c: c IN ('total_sessions', 'total_pageviews', 'active_days', 'avg_session_duration', 'avg_pages_per_session', 'bounce_rate', 'mobile_ratio', 'desktop_ratio', 'pageviews_per_session', 'days_since_last_visit', 'account_age_days', 'ratio_sports', 'ratio_entertainment', 'ratio_celebrity', 'ratio_shopping', 'ratio_opinion', 'ratio_world_news', 'ratio_business', 'ratio_lifestyle', 'has_subscription', 'subscription_amount', 'total_billing_cycles', 'days_until_renewal', 'newsletter_count', 'open_rate', 'click_through_rate', 'email_engagement_score', 'nl_sports_alerts', 'nl_morning_report', 'nl_page_six_daily', 'nl_celebrity_news', 'nl_evening_update', 'nl_post_opinion', 'total_comments', 'total_likes_given', 'total_shares', 'social_engagement_score', 'total_affiliate_clicks', 'total_transactions', 'total_revenue_generated', 'conversion_rate', 'avg_transaction_value', 'unique_advertisers_clicked', 'age_score', 'income_score', 'has_children'))) FROM feature_store),
nonnull AS (UNPIVOT counts ON COLUMNS(*) INTO NAME subject VALUE n),
total AS (SELECT COUNT(*) AS rows FROM feature_store),
src AS (SELECT 'users' AS subject, COUNT(*) AS n, 1.0 AS target FROM users
        UNION ALL SELECT 'identity_bridge', COUNT(*), 0.95 FROM identity_bridge
        UNION ALL SELECT 'subscriptions', COUNT(*), 0.10 FROM subscriptions
        UNION ALL SELECT 'newsletter', COUNT(*), 1.0 FROM newsletter
        UNION ALL SELECT 'push_subscribers', COUNT(*), 0.35 FROM push_subscribers
        UNION ALL SELECT 'demographics', COUNT(*), 0.70 FROM demographics
        UNION ALL SELECT 'feature_store', COUNT(*), 1.0 FROM feature_store),
checks AS (
    SELECT 'row_count' AS "check", 'feature_store' AS subject, CAST((SELECT rows FROM total) AS DOUBLE) AS observed,
           CAST((SELECT u FROM u) AS DOUBLE) AS expected, (SELECT rows FROM total) = (SELECT u FROM u) AS passed
    UNION ALL
    SELECT 'feature_nulls', subject, n / GREATEST((SELECT rows FROM total), 1), 0.95,
           n / GREATEST((SELECT rows FROM total), 1) >= 0.95
    FROM nonnull
    UNION ALL
    SELECT 'source_coverage', subject, n / (SELECT u FROM u), CAST(target AS DOUBLE),
           ABS(n / (SELECT u FROM u) - target) <= 0.02 + 1e-12
    FROM src)
SELECT * FROM checks
UNION ALL SELECT 'gate', 'all', NULL, NULL, BOOL_AND(passed) FROM checks
