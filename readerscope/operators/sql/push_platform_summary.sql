-- Push subscribers by platform.
WITH g AS (SELECT platform, COUNT(*) AS subscribers, COUNT(*) FILTER (WHERE push_is_active) AS active,
                  SUM(push_open_count) AS opens, COUNT(push_open_count) AS n_opens
           FROM push_subscribers GROUP BY platform)
SELECT platform, subscribers,
       CAST((2000 * subscribers + SUM(subscribers) OVER ()) // (2 * SUM(subscribers) OVER ()) AS DOUBLE) / 10 AS pct,
       active,
       CAST((2 * opens * 10 + n_opens) // (2 * n_opens) AS DOUBLE) / 10 AS avg_push_open_count
FROM g
