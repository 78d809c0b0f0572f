-- Demographic rows in three confidence bands.
WITH b AS (SELECT CASE WHEN match_confidence >= 0.90 THEN '0.90-1.00 (high)'
                       WHEN match_confidence >= 0.70 THEN '0.70-0.89 (above threshold)'
                       ELSE 'below 0.70 (excluded from ML)' END AS confidence_bucket
           FROM demographics),
g AS (SELECT confidence_bucket, COUNT(*) AS records FROM b GROUP BY 1)
SELECT confidence_bucket, records,
       CAST((2000 * records + SUM(records) OVER ()) // (2 * SUM(records) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
