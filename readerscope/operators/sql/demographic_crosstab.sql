-- Demographic rows by age and income band.
WITH g AS (SELECT age_range, income_range, COUNT(*) AS users,
                  COUNT(*) FILTER (WHERE has_children) AS has_children_count
           FROM demographics GROUP BY age_range, income_range)
SELECT age_range, income_range, users,
       CAST((2000 * users + SUM(users) OVER ()) // (2 * SUM(users) OVER ()) AS DOUBLE) / 10 AS pct,
       has_children_count
FROM g
