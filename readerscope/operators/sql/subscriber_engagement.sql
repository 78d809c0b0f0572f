-- Engagement of this week's feature rows per subscription status and plan (each user once per pair).
WITH ev AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL),
web AS (SELECT user_id, COUNT(DISTINCT session_id) AS s, MAX(event_date) AS last_date FROM ev GROUP BY user_id),
nl AS (SELECT user_id, open_rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, record_id DESC) AS rk
        FROM newsletter WHERE user_id IS NOT NULL) WHERE rk = 1),
com AS (SELECT user_id, COUNT(*) AS clicks FROM (SELECT DISTINCT * FROM affiliate_clicks WHERE user_id IS NOT NULL)
        GROUP BY user_id),
f AS (SELECT u.user_id, COALESCE(web.s, 0) AS sessions,
             CAST(LEAST(GREATEST(COALESCE(nl.open_rate, 0), 0), 1) AS DECIMAL(5,4)) AS open_rate,
             COALESCE(com.clicks, 0) AS clicks, COALESCE(DATE '2026-06-01' - web.last_date, 365) AS recency
      FROM users u LEFT JOIN web ON web.user_id = u.user_id LEFT JOIN nl ON nl.user_id = u.user_id
      LEFT JOIN com ON com.user_id = u.user_id),
h AS (SELECT DISTINCT user_id, status, plan_id FROM subscriptions WHERE user_id IS NOT NULL),
j AS (SELECT h.status, h.plan_id, f.* FROM h JOIN f ON h.user_id = f.user_id)
SELECT status, plan_id, COUNT(*) AS subscribers,
       CAST((2 * SUM(sessions) * 10 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS avg_sessions,
       CAST((2 * SUM(CAST(open_rate * 10000 AS BIGINT)) * 1000 + COUNT(*) * 10000) // (2 * COUNT(*) * 10000) AS DOUBLE)
           / 1000 AS avg_open_rate,
       CAST((2 * SUM(clicks) * 10 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS avg_affiliate_clicks,
       CASE WHEN SUM(recency) >= 0 THEN CAST((2 * SUM(recency) * 10 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
            ELSE -CAST((2 * -SUM(recency) * 10 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 END
           AS avg_days_since_last_visit
FROM j GROUP BY status, plan_id
