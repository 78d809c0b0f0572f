-- Users per persona label.
WITH g AS (SELECT persona_label, COUNT(*) AS users FROM feature_store GROUP BY persona_label)
SELECT persona_label, users,
       CAST((2000 * users + SUM(users) OVER ()) // (2 * SUM(users) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
