-- Each user's most recent active subscription.
SELECT user_id, subscription_id, plan_id, amount, billing_cycle_count, next_billing_date, started_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY started_at DESC, subscription_id DESC) AS rk
      FROM subscriptions WHERE status = 'active' AND user_id IS NOT NULL)
WHERE rk = 1
