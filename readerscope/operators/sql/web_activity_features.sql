-- Per-user web activity from distinct events (unrounded).
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM web_events WHERE user_id IS NOT NULL
), agg AS (
    SELECT user_id,
           COUNT(*) AS n,
           COUNT(DISTINCT session_id) AS s,
           COUNT(DISTINCT event_date) AS active_days,
           COUNT(DISTINCT CASE WHEN is_bounce THEN session_id END) AS bounced,
           SUM(engagement_time_msec) AS eng_sum,
           COUNT(engagement_time_msec) AS eng_n,
           COUNT(*) FILTER (WHERE device_category = 'mobile') AS mobile_n,
           COUNT(*) FILTER (WHERE device_category = 'desktop') AS desktop_n,
           COUNT(*) FILTER (WHERE page_category = 'sports') AS sports_n,
           COUNT(*) FILTER (WHERE page_category = 'entertainment') AS entertainment_n,
           COUNT(*) FILTER (WHERE page_category = 'celebrity') AS celebrity_n,
           COUNT(*) FILTER (WHERE page_category = 'shopping') AS shopping_n,
           COUNT(*) FILTER (WHERE page_category = 'opinion') AS opinion_n,
           COUNT(*) FILTER (WHERE page_category = 'world_news') AS world_news_n,
           COUNT(*) FILTER (WHERE page_category = 'business') AS business_n,
           COUNT(*) FILTER (WHERE page_category = 'lifestyle') AS lifestyle_n,
           MAX(event_date) AS last_event_date
    FROM ev GROUP BY user_id
)
SELECT user_id,
       s AS total_sessions,
       n AS total_pageviews,
       active_days,
       eng_sum::DOUBLE / eng_n / 1000.0 AS avg_session_duration,
       CASE WHEN s > 0 THEN n::DOUBLE / s ELSE 0.0 END AS pageviews_per_session,
       CASE WHEN s > 0 THEN bounced::DOUBLE / s ELSE 0.0 END AS bounce_rate,
       mobile_n::DOUBLE / n AS mobile_ratio,
       desktop_n::DOUBLE / n AS desktop_ratio,
       sports_n::DOUBLE / n AS ratio_sports,
       entertainment_n::DOUBLE / n AS ratio_entertainment,
       celebrity_n::DOUBLE / n AS ratio_celebrity,
       shopping_n::DOUBLE / n AS ratio_shopping,
       opinion_n::DOUBLE / n AS ratio_opinion,
       world_news_n::DOUBLE / n AS ratio_world_news,
       business_n::DOUBLE / n AS ratio_business,
       lifestyle_n::DOUBLE / n AS ratio_lifestyle,
       last_event_date
FROM agg
