-- Web events by event name over distinct event ids, with share of all events (half up, 1 decimal).
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events),
g AS (SELECT event_name, COUNT(*) AS event_count, COUNT(DISTINCT user_pseudo_id) AS unique_users
      FROM ev GROUP BY event_name)
SELECT event_name, event_count, unique_users,
       CAST((2000 * event_count + SUM(event_count) OVER ()) // (2 * SUM(event_count) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
