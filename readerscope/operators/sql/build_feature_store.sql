-- One feature row per user: per-source aggregates left-joined onto users, imputed,
-- derived and rounded half up (ratios of counts in integer arithmetic).
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM web_events WHERE user_id IS NOT NULL
), web AS (
    SELECT user_id, COUNT(*) AS n, COUNT(DISTINCT session_id) AS s,
           COUNT(DISTINCT CASE WHEN is_bounce THEN session_id END) AS bounced,
           MAX(event_date) AS last_event_date
    FROM ev GROUP BY user_id
), subs AS (
    SELECT user_id, BOOL_OR(status = 'active') AS has_subscription
    FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
), nl AS (
    SELECT user_id, open_rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, record_id DESC) AS rk
        FROM newsletter WHERE user_id IS NOT NULL) WHERE rk = 1
), soc AS (
    SELECT user_id,
           COUNT(*) FILTER (WHERE event_type = 'comment') AS c,
           COUNT(*) FILTER (WHERE event_type = 'like') AS l,
           COUNT(*) FILTER (WHERE event_type = 'share') AS sh
    FROM (SELECT DISTINCT ON (engagement_id) * FROM social_events WHERE user_id IS NOT NULL)
    GROUP BY user_id
), com AS (
    SELECT user_id, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE converted) AS txns,
           COALESCE(SUM(transaction_amount), 0) AS revenue
    FROM (SELECT DISTINCT ON (click_id) * FROM affiliate_clicks WHERE user_id IS NOT NULL)
    GROUP BY user_id
), dem AS (
    SELECT user_id, age_range FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                     ORDER BY match_confidence DESC, match_date DESC, demo_id) AS rk
        FROM demographics WHERE user_id IS NOT NULL AND NOT excluded) WHERE rk = 1
), j AS (
    SELECT u.user_id, u.created_at AS user_created_at,
           COALESCE(web.n, 0) AS n, COALESCE(web.s, 0) AS s, COALESCE(web.bounced, 0) AS bounced,
           web.last_event_date, subs.has_subscription, nl.open_rate,
           COALESCE(soc.c, 0) AS c, COALESCE(soc.l, 0) AS l, COALESCE(soc.sh, 0) AS sh,
           COALESCE(com.clicks, 0) AS clicks, COALESCE(com.txns, 0) AS txns,
           COALESCE(com.revenue, 0) AS revenue, dem.age_range
    FROM users u
    LEFT JOIN web ON web.user_id = u.user_id
    LEFT JOIN subs ON subs.user_id = u.user_id
    LEFT JOIN nl ON nl.user_id = u.user_id
    LEFT JOIN soc ON soc.user_id = u.user_id
    LEFT JOIN com ON com.user_id = u.user_id
    LEFT JOIN dem ON dem.user_id = u.user_id
)
SELECT user_id,
       TIMESTAMP '2026-06-01 00:00:00' AS created_at,
       s = 0 AS is_new_user,
       CAST(s AS INTEGER) AS total_sessions,
       CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * n * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(8,4))
           AS avg_pages_per_session,
       CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * bounced * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(5,4))
           AS bounce_rate,
       CAST(COALESCE(DATE '2026-06-01' - last_event_date, 365) AS INTEGER) AS days_since_last_visit,
       CAST(DATE '2026-06-01' - CAST(user_created_at AS DATE) AS INTEGER) AS account_age_days,
       COALESCE(has_subscription, FALSE) AS has_subscription,
       CAST(LEAST(GREATEST(COALESCE(open_rate, 0), 0), 1) AS DECIMAL(5,4)) AS open_rate,
       CAST(3 * c + l + 2 * sh AS INTEGER) AS social_engagement_score,
       CAST(CASE WHEN clicks = 0 THEN 0 ELSE ((2 * txns * 10000 + clicks) // (2 * clicks)) / 10000.0 END
            AS DECIMAL(5,4)) AS conversion_rate,
       CAST(CASE WHEN txns = 0 THEN 0
                 ELSE ((2 * CAST(revenue * 100 AS BIGINT) * 100 + txns * 100) // (2 * txns * 100)) / 100.0 END
            AS DECIMAL(10,2)) AS avg_transaction_value,
       CAST(CASE age_range WHEN 'age_18_24' THEN 1 WHEN 'age_25_34' THEN 2 WHEN 'age_35_44' THEN 3
                           WHEN 'age_45_54' THEN 4 WHEN 'age_55_64' THEN 5 WHEN 'age_65_plus' THEN 6
                           ELSE 0 END AS SMALLINT) AS age_score,
       CAST(NULL AS VARCHAR) AS persona_label
FROM j
