-- Web feature columns built from events stitched to users through the bridge.
WITH ev0 AS (SELECT DISTINCT ON (event_id) * FROM web_events),
br AS (SELECT user_pseudo_id, MIN(user_id) AS bridge_user FROM identity_bridge GROUP BY user_pseudo_id),
ev AS (SELECT ev0.* REPLACE (COALESCE(ev0.user_id, br.bridge_user) AS user_id)
       FROM ev0 LEFT JOIN br ON ev0.user_pseudo_id = br.user_pseudo_id),
web AS (SELECT user_id, COUNT(*) AS n, COUNT(DISTINCT session_id) AS s, COUNT(DISTINCT event_date) AS days,
               COUNT(DISTINCT CASE WHEN is_bounce THEN session_id END) AS bounced,
               SUM(engagement_time_msec) AS eng, COUNT(engagement_time_msec) AS eng_n,
               COUNT(*) FILTER (WHERE device_category = 'mobile') AS mob,
               COUNT(*) FILTER (WHERE device_category = 'desktop') AS desk,
               COUNT(*) FILTER (WHERE page_category = 'sports') AS c1,
               COUNT(*) FILTER (WHERE page_category = 'entertainment') AS c2,
               COUNT(*) FILTER (WHERE page_category = 'celebrity') AS c3,
               COUNT(*) FILTER (WHERE page_category = 'shopping') AS c4,
               COUNT(*) FILTER (WHERE page_category = 'opinion') AS c5,
               COUNT(*) FILTER (WHERE page_category = 'world_news') AS c6,
               COUNT(*) FILTER (WHERE page_category = 'business') AS c7,
               COUNT(*) FILTER (WHERE page_category = 'lifestyle') AS c8,
               MAX(event_date) AS last_date
        FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (SELECT u.user_id, COALESCE(n, 0) AS n, COALESCE(s, 0) AS s, COALESCE(days, 0) AS days,
             COALESCE(bounced, 0) AS bounced, eng, COALESCE(eng_n, 0) AS eng_n, COALESCE(mob, 0) AS mob,
             COALESCE(desk, 0) AS desk, COALESCE(c1, 0) AS c1, COALESCE(c2, 0) AS c2, COALESCE(c3, 0) AS c3,
             COALESCE(c4, 0) AS c4, COALESCE(c5, 0) AS c5, COALESCE(c6, 0) AS c6, COALESCE(c7, 0) AS c7,
             COALESCE(c8, 0) AS c8, last_date
      FROM users u LEFT JOIN web ON web.user_id = u.user_id)
SELECT user_id, s = 0 AS is_new_user, CAST(s AS INTEGER) AS total_sessions, CAST(n AS INTEGER) AS total_pageviews,
       CAST(days AS INTEGER) AS active_days,
       CAST(CASE WHEN eng_n = 0 THEN 0 ELSE ((2 * eng * 100 + eng_n * 1000) // (2 * eng_n * 1000)) / 100.0 END
            AS DECIMAL(10,2)) AS avg_session_duration,
       CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * n * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(8,4))
           AS avg_pages_per_session,
       CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * bounced * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(5,4))
           AS bounce_rate,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * mob * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS mobile_ratio,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * desk * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS desktop_ratio,
       CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * n * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(8,4))
           AS pageviews_per_session,
       CAST(COALESCE(DATE '2026-06-01' - last_date, 365) AS INTEGER) AS days_since_last_visit,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c1 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_sports,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c2 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_entertainment,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c3 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_celebrity,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c4 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_shopping,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c5 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_opinion,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c6 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_world_news,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c7 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_business,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * c8 * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4)) AS ratio_lifestyle
FROM j
