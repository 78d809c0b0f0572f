-- Model input of users with at least five sessions: 46 doubles, four counts log-compressed.
SELECT user_id,
       [LN(1 + CAST(total_sessions AS DOUBLE)),
        LN(1 + CAST(total_pageviews AS DOUBLE)),
        CAST(active_days AS DOUBLE),
        CAST(avg_session_duration AS DOUBLE),
        CAST(avg_pages_per_session AS DOUBLE),
        CAST(bounce_rate AS DOUBLE),
        CAST(mobile_ratio AS DOUBLE),
        CAST(desktop_ratio AS DOUBLE),
        CAST(pageviews_per_session AS DOUBLE),
        CAST(days_since_last_visit AS DOUBLE),
        CAST(account_age_days AS DOUBLE),
        CAST(ratio_sports AS DOUBLE),
        CAST(ratio_entertainment AS DOUBLE),
        CAST(ratio_celebrity AS DOUBLE),
        CAST(ratio_shopping AS DOUBLE),
        CAST(ratio_opinion AS DOUBLE),
        CAST(ratio_world_news AS DOUBLE),
        CAST(ratio_business AS DOUBLE),
        CAST(ratio_lifestyle AS DOUBLE),
        CAST(CAST(has_subscription AS INTEGER) AS DOUBLE),
        CAST(subscription_amount AS DOUBLE),
        CAST(total_billing_cycles AS DOUBLE),
        CAST(days_until_renewal AS DOUBLE),
        CAST(newsletter_count AS DOUBLE),
        CAST(open_rate AS DOUBLE),
        CAST(click_through_rate AS DOUBLE),
        CAST(email_engagement_score AS DOUBLE),
        CAST(CAST(nl_sports_alerts AS INTEGER) AS DOUBLE),
        CAST(CAST(nl_morning_report AS INTEGER) AS DOUBLE),
        CAST(CAST(nl_page_six_daily AS INTEGER) AS DOUBLE),
        CAST(CAST(nl_celebrity_news AS INTEGER) AS DOUBLE),
        CAST(CAST(nl_evening_update AS INTEGER) AS DOUBLE),
        CAST(CAST(nl_post_opinion AS INTEGER) AS DOUBLE),
        LN(1 + CAST(total_comments AS DOUBLE)),
        CAST(total_likes_given AS DOUBLE),
        CAST(total_shares AS DOUBLE),
        CAST(social_engagement_score AS DOUBLE),
        LN(1 + CAST(total_affiliate_clicks AS DOUBLE)),
        CAST(total_transactions AS DOUBLE),
        CAST(total_revenue_generated AS DOUBLE),
        CAST(conversion_rate AS DOUBLE),
        CAST(avg_transaction_value AS DOUBLE),
        CAST(unique_advertisers_clicked AS DOUBLE),
        CAST(age_score AS DOUBLE),
        CAST(income_score AS DOUBLE),
        CAST(CAST(has_children AS INTEGER) AS DOUBLE)] AS features
FROM feature_store WHERE total_sessions >= 5
