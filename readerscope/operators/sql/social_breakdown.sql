-- Social events by type: count, distinct users, share.
WITH g AS (SELECT event_type, COUNT(*) AS event_count, COUNT(DISTINCT user_id) AS unique_users
           FROM social_events GROUP BY event_type)
SELECT event_type, event_count, unique_users,
       CAST((2000 * event_count + SUM(event_count) OVER ()) // (2 * SUM(event_count) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
