-- Users in six bounce-rate bands.
WITH b AS (SELECT CASE WHEN bounce_rate = 0 THEN '0.00 (no bounce)'
                       WHEN bounce_rate < 0.20 THEN '0.01-0.19 (low)'
                       WHEN bounce_rate < 0.40 THEN '0.20-0.39 (moderate)'
                       WHEN bounce_rate < 0.60 THEN '0.40-0.59 (average)'
                       WHEN bounce_rate < 0.80 THEN '0.60-0.79 (high)'
                       ELSE '0.80-1.00 (very high)' END AS bounce_bucket
           FROM feature_store),
g AS (SELECT bounce_bucket, COUNT(*) AS users FROM b GROUP BY 1)
SELECT bounce_bucket, users,
       CAST((2000 * users + SUM(users) OVER ()) // (2 * SUM(users) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
