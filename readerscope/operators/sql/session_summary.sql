-- One row per (anonymous id, session) over distinct events.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events WHERE session_id IS NOT NULL)
SELECT user_pseudo_id, session_id, MIN(user_id) AS user_id, COUNT(*) AS event_count,
       CAST(SUM(engagement_time_msec) AS BIGINT) AS total_engagement_msec,
       MIN(event_timestamp) AS first_event_at, MAX(event_timestamp) AS last_event_at,
       COUNT(*) = 1 AND SUM(engagement_time_msec) < 10000 AS bounced
FROM ev GROUP BY user_pseudo_id, session_id
