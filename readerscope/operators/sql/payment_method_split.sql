-- Subscriptions by payment method with share.
WITH g AS (SELECT payment_method, COUNT(*) AS "count" FROM subscriptions GROUP BY payment_method)
SELECT payment_method, "count",
       CAST((2000 * "count" + SUM("count") OVER ()) // (2 * SUM("count") OVER ()) AS DOUBLE) / 10 AS pct
FROM g
