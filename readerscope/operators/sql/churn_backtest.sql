-- The churn score at six past dates against cancellations within the next 30 days.
WITH merged AS (
-- Stored subscriptions with each one's latest change applied unless it is older than the stored row.
WITH w AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC, change_id DESC) AS rk,
               MIN(updated_at) OVER (PARTITION BY subscription_id) AS first_change_at
        FROM subscription_updates) WHERE rk = 1),
j AS (SELECT COALESCE(s.subscription_id, w.subscription_id) AS sid, s.subscription_id IS NOT NULL AS has_stored,
             w.subscription_id IS NOT NULL AND (s.subscription_id IS NULL OR w.updated_at >= s.updated_at) AS take,
             s.user_id AS s_user_id, s.billing_customer_id, s.plan_id AS s_plan_id, s.status AS s_status,
             s.amount AS s_amount, s.currency, s.billing_cycle_count AS s_cycles,
             s.next_billing_date AS s_next, s.started_at AS s_started, s.canceled_at AS s_canceled,
             s.payment_method AS s_pay, s.created_at AS s_created, s.updated_at AS s_updated,
             w.user_id, w.plan_id, w.status, w.amount, w.billing_cycle_count, w.next_billing_date, w.started_at,
             w.canceled_at, w.payment_method, w.updated_at, w.first_change_at
      FROM subscriptions s FULL OUTER JOIN w ON s.subscription_id = w.subscription_id)
SELECT sid AS subscription_id,
       CASE WHEN take THEN user_id ELSE s_user_id END AS user_id,
       billing_customer_id,
       CASE WHEN take THEN plan_id ELSE s_plan_id END AS plan_id,
       CASE WHEN take THEN status ELSE s_status END AS status,
       CASE WHEN take THEN amount ELSE s_amount END AS amount,
       CASE WHEN has_stored THEN currency ELSE 'USD' END AS currency,
       CASE WHEN take THEN billing_cycle_count ELSE s_cycles END AS billing_cycle_count,
       CASE WHEN take THEN next_billing_date ELSE s_next END AS next_billing_date,
       CASE WHEN take THEN started_at ELSE s_started END AS started_at,
       CASE WHEN take THEN canceled_at ELSE s_canceled END AS canceled_at,
       CASE WHEN take THEN payment_method ELSE s_pay END AS payment_method,
       CASE WHEN has_stored THEN s_created ELSE first_change_at END AS created_at,
       CASE WHEN take THEN updated_at ELSE s_updated END AS updated_at
FROM j
), t AS (SELECT UNNEST([DATE '2025-12-01', DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01']) AS day),
web AS (SELECT day, user_id, COUNT(DISTINCT session_id) AS s, COUNT(DISTINCT CASE WHEN is_bounce THEN session_id END) AS b,
               day - MAX(event_date) AS recency
        FROM t JOIN (SELECT DISTINCT * FROM web_events WHERE user_id IN (SELECT user_id FROM users)) e
          ON e.event_timestamp < day AND e.created_at < day GROUP BY day, user_id),
bill AS (SELECT day, user_id,
                MAX(GREATEST(0, billing_cycle_count - GREATEST(0, EPOCH_US(LEAST(canceled_at, TIMESTAMP '2026-06-01') - CAST(day AS TIMESTAMP))
                                                                  // (30 * 86400000000)))) AS cycles,
                BOOL_OR(canceled_at IS NULL OR canceled_at >= day) AS subscribed,
                BOOL_OR(COALESCE(canceled_at >= day AND canceled_at < day + INTERVAL 30 DAY, FALSE)) AS canceled
         FROM t JOIN merged ON started_at < day GROUP BY day, user_id),
f AS (SELECT web.day, web.user_id, recency, ((2 * b * 10000 + s) // (2 * s)) / 10000.0 AS bounce, COALESCE(cycles, 0) AS cycles, subscribed, canceled
      FROM web JOIN users u ON u.user_id = web.user_id AND u.created_at < web.day
      LEFT JOIN bill ON bill.day = web.day AND bill.user_id = web.user_id WHERE s >= 5),
z AS (SELECT *, 0.4 * COALESCE((recency - AVG(recency) OVER w) / NULLIF(STDDEV_POP(recency) OVER w, 0), 0)
             + 0.3 * COALESCE((bounce - AVG(bounce) OVER w) / NULLIF(STDDEV_POP(bounce) OVER w, 0), 0)
             - 0.3 * COALESCE((cycles - AVG(cycles) OVER w) / NULLIF(STDDEV_POP(cycles) OVER w, 0), 0) AS x
      FROM f WINDOW w AS (PARTITION BY day)),
s AS (SELECT day, canceled, 1 / (1 + EXP(-x)) AS score FROM z WHERE subscribed),
pairs AS (SELECT a.day, AVG(CASE WHEN ROUND(a.score, 9) > ROUND(b.score, 9) THEN 1 WHEN ROUND(a.score, 9) = ROUND(b.score, 9) THEN 0.5 ELSE 0 END) AS auc
          FROM s a JOIN s b ON a.day = b.day AND a.canceled AND NOT b.canceled GROUP BY ALL)
SELECT t.day AS as_of, COUNT(s.day) AS subscribers, COUNT(*) FILTER (WHERE canceled) AS canceled,
       AVG(score) FILTER (WHERE canceled) AS canceled_mean_score, AVG(score) FILTER (WHERE NOT canceled) AS kept_mean_score,
       ANY_VALUE(auc) AS auc
FROM t LEFT JOIN s ON s.day = t.day LEFT JOIN pairs ON pairs.day = t.day GROUP BY t.day
