-- Cold-start label for users below five sessions of this week's build.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE user_id IS NOT NULL),
web AS (SELECT user_id, COUNT(*) AS n, COUNT(DISTINCT session_id) AS s,
               COUNT(*) FILTER (WHERE page_category = 'sports') AS sp,
               COUNT(*) FILTER (WHERE page_category = 'celebrity') AS ce,
               COUNT(*) FILTER (WHERE page_category = 'entertainment') AS en
        FROM ev GROUP BY user_id),
subs AS (SELECT user_id, BOOL_OR(status = 'active') AS has_sub FROM subscriptions GROUP BY user_id),
nl AS (SELECT user_id, newsletter_count FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, record_id DESC) AS rk
        FROM newsletter WHERE user_id IS NOT NULL) WHERE rk = 1),
f AS (SELECT u.user_id, COALESCE(web.s, 0) AS s,
             CASE WHEN COALESCE(web.n, 0) = 0 THEN 0 ELSE ((2 * web.sp * 10000 + web.n) // (2 * web.n)) / 10000.0 END AS r_sp,
             CASE WHEN COALESCE(web.n, 0) = 0 THEN 0 ELSE ((2 * web.ce * 10000 + web.n) // (2 * web.n)) / 10000.0 END AS r_ce,
             CASE WHEN COALESCE(web.n, 0) = 0 THEN 0 ELSE ((2 * web.en * 10000 + web.n) // (2 * web.n)) / 10000.0 END AS r_en,
             COALESCE(subs.has_sub, FALSE) AS has_sub, COALESCE(nl.newsletter_count, 0) AS nc
      FROM users u LEFT JOIN web ON web.user_id = u.user_id LEFT JOIN subs ON subs.user_id = u.user_id
      LEFT JOIN nl ON nl.user_id = u.user_id)
SELECT user_id,
       CASE WHEN r_sp > 0.50 THEN 'sports_cold_start'
            WHEN r_ce + r_en > 0.50 THEN 'celebrity_cold_start'
            WHEN has_sub THEN 'subscription_cold_start'
            WHEN nc > 0 THEN 'newsletter_cold_start'
            ELSE 'new_user' END AS persona_label
FROM f WHERE s < 5
