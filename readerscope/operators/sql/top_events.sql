-- The ten most frequent event names (distinct event ids), ties by name.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events)
SELECT event_name, COUNT(*) AS event_count, COUNT(DISTINCT user_pseudo_id) AS unique_users
FROM ev GROUP BY event_name ORDER BY event_count DESC, event_name LIMIT 10
