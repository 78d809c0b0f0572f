-- Subscriptions by status and plan.
SELECT status, plan_id, COUNT(*) AS subscriptions,
       CAST((2 * SUM(CAST(amount * 100 AS BIGINT)) * 100 + COUNT(amount) * 100) // (2 * COUNT(amount) * 100)
            AS DOUBLE) / 100 AS avg_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       (2 * SUM(billing_cycle_count) + COUNT(billing_cycle_count)) // (2 * COUNT(billing_cycle_count))
           AS avg_billing_cycles
FROM subscriptions GROUP BY status, plan_id
