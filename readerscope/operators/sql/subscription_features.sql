-- Four independent per-user maxima over subscription rows.
SELECT user_id,
       BOOL_OR(status = 'active') AS has_subscription,
       CAST(COALESCE(MAX(CASE WHEN status = 'active' THEN amount END), 0) AS DECIMAL(10,2)) AS subscription_amount,
       CAST(MAX(billing_cycle_count) AS INTEGER) AS total_billing_cycles,
       CAST(MAX(CASE WHEN status IN ('active', 'past_due') AND next_billing_date IS NOT NULL
                     THEN next_billing_date - DATE '2026-06-01' ELSE 0 END) AS INTEGER) AS days_until_renewal
FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
