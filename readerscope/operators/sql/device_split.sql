-- Web events by device category as stored, with distinct visitors and share.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events),
g AS (SELECT device_category, COUNT(*) AS events, COUNT(DISTINCT user_pseudo_id) AS unique_users
      FROM ev GROUP BY device_category)
SELECT device_category, events, unique_users,
       CAST((2000 * events + SUM(events) OVER ()) // (2 * SUM(events) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
