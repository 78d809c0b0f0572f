-- Engaged users, mean (whole) and maximum events per user.
WITH per AS (SELECT user_id, COUNT(*) AS n FROM social_events GROUP BY user_id)
SELECT COUNT(*) AS engaged_users, (2 * SUM(n) + COUNT(*)) // (2 * COUNT(*)) AS avg_events_per_user,
       MAX(n) AS max_events_per_user
FROM per
