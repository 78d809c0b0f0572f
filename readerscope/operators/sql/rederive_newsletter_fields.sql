-- Tier, score, count and subscription list recomputed from rates and flags.
WITH d AS (
    SELECT record_id,
           CAST(CASE WHEN open_rate < 0.15 THEN 0 WHEN open_rate < 0.35 THEN 1 ELSE 2 END AS SMALLINT) AS s,
           CASE WHEN open_rate < 0.15 THEN 'low' WHEN open_rate < 0.35 THEN 'medium' ELSE 'high' END AS t,
           CAST(nl_sports_alerts::INT + nl_morning_report::INT + nl_page_six_daily::INT + nl_celebrity_news::INT
                + nl_evening_update::INT + nl_post_opinion::INT AS SMALLINT) AS c,
           NULLIF(CONCAT_WS('|',
                CASE WHEN nl_sports_alerts THEN 'nl_sports_alerts' END,
                CASE WHEN nl_morning_report THEN 'nl_morning_report' END,
                CASE WHEN nl_page_six_daily THEN 'nl_page_six_daily' END,
                CASE WHEN nl_celebrity_news THEN 'nl_celebrity_news' END,
                CASE WHEN nl_evening_update THEN 'nl_evening_update' END,
                CASE WHEN nl_post_opinion THEN 'nl_post_opinion' END,
                CASE WHEN nl_breaking_news THEN 'nl_breaking_news' END,
                CASE WHEN nl_real_estate THEN 'nl_real_estate' END,
                CASE WHEN nl_tech_news THEN 'nl_tech_news' END,
                CASE WHEN nl_lifestyle_weekly THEN 'nl_lifestyle_weekly' END), '') AS l,
           email_engagement_score, engagement_tier, newsletter_count, subscribed_newsletters
    FROM newsletter)
SELECT record_id, s AS email_engagement_score, t AS engagement_tier, c AS newsletter_count,
       l AS subscribed_newsletters,
       (s IS NOT DISTINCT FROM email_engagement_score) AND (t IS NOT DISTINCT FROM engagement_tier)
       AND (c IS NOT DISTINCT FROM newsletter_count) AND (l IS NOT DISTINCT FROM subscribed_newsletters)
           AS matches_stored
FROM d
