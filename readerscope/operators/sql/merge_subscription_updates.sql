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
