-- Stored rows updated with this week's build; model columns keep stored values.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE user_id IS NOT NULL),
web AS (SELECT user_id, COUNT(*) AS n, COUNT(DISTINCT session_id) AS s, MAX(event_date) AS last_date
        FROM ev GROUP BY user_id),
subs AS (SELECT user_id, BOOL_OR(status = 'active') AS has_sub FROM subscriptions WHERE user_id IS NOT NULL
         GROUP BY user_id),
nl AS (SELECT user_id, open_rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, record_id DESC) AS rk
        FROM newsletter WHERE user_id IS NOT NULL) WHERE rk = 1),
soc AS (SELECT user_id, COUNT(*) FILTER (WHERE event_type = 'comment') AS c,
               COUNT(*) FILTER (WHERE event_type = 'like') AS l, COUNT(*) FILTER (WHERE event_type = 'share') AS sh
        FROM (SELECT DISTINCT * FROM social_events WHERE user_id IS NOT NULL) GROUP BY user_id),
com AS (SELECT user_id, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE converted) AS txns
        FROM (SELECT DISTINCT * FROM affiliate_clicks WHERE user_id IS NOT NULL) GROUP BY user_id),
dem AS (SELECT user_id, age_range FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY match_confidence DESC, match_date DESC, demo_id) AS rk
        FROM demographics WHERE user_id IS NOT NULL AND NOT excluded) WHERE rk = 1),
upd AS (
    SELECT u.user_id, TIMESTAMP '2026-06-01 00:00:00' AS updated_at,
           CAST(COALESCE(web.s, 0) AS INTEGER) AS total_sessions, CAST(COALESCE(web.n, 0) AS INTEGER) AS total_pageviews,
           CAST(COALESCE(DATE '2026-06-01' - web.last_date, 365) AS INTEGER) AS days_since_last_visit,
           COALESCE(subs.has_sub, FALSE) AS has_subscription,
           CAST(LEAST(GREATEST(COALESCE(nl.open_rate, 0), 0), 1) AS DECIMAL(5,4)) AS open_rate,
           CAST(3 * COALESCE(soc.c, 0) + COALESCE(soc.l, 0) + 2 * COALESCE(soc.sh, 0) AS INTEGER) AS social_engagement_score,
           CAST(CASE WHEN COALESCE(com.clicks, 0) = 0 THEN 0
                     ELSE ((2 * com.txns * 10000 + com.clicks) // (2 * com.clicks)) / 10000.0 END AS DECIMAL(5,4))
               AS conversion_rate,
           CAST(CASE dem.age_range WHEN 'age_18_24' THEN 1 WHEN 'age_25_34' THEN 2 WHEN 'age_35_44' THEN 3
                                   WHEN 'age_45_54' THEN 4 WHEN 'age_55_64' THEN 5 WHEN 'age_65_plus' THEN 6
                                   ELSE 0 END AS SMALLINT) AS age_score
    FROM users u LEFT JOIN web ON web.user_id = u.user_id LEFT JOIN subs ON subs.user_id = u.user_id
    LEFT JOIN nl ON nl.user_id = u.user_id LEFT JOIN soc ON soc.user_id = u.user_id
    LEFT JOIN com ON com.user_id = u.user_id LEFT JOIN dem ON dem.user_id = u.user_id)
SELECT COALESCE(upd.user_id, fs.user_id) AS user_id,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.updated_at ELSE fs.updated_at END AS updated_at,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.total_sessions ELSE fs.total_sessions END AS total_sessions,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.total_pageviews ELSE fs.total_pageviews END AS total_pageviews,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.days_since_last_visit ELSE fs.days_since_last_visit END
           AS days_since_last_visit,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.has_subscription ELSE fs.has_subscription END AS has_subscription,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.open_rate ELSE fs.open_rate END AS open_rate,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.social_engagement_score ELSE fs.social_engagement_score END
           AS social_engagement_score,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.conversion_rate ELSE fs.conversion_rate END AS conversion_rate,
       CASE WHEN upd.user_id IS NOT NULL THEN upd.age_score ELSE fs.age_score END AS age_score,
       fs.persona_label, fs.cluster_id, fs.last_updated, fs.churn_propensity_score
FROM feature_store fs FULL OUTER JOIN upd ON fs.user_id = upd.user_id
