-- Signed-in users (new or returning) and anonymous visitors per Monday-start week.
WITH ev AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, user_id, user_pseudo_id FROM web_events),
first AS (SELECT user_id, MIN(week_start) AS first_week FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
uw AS (SELECT DISTINCT week_start, user_id FROM ev WHERE user_id IS NOT NULL),
u AS (SELECT uw.week_start, COUNT(*) AS signed_in_users, COUNT(*) FILTER (WHERE uw.week_start = first.first_week) AS new_users
      FROM uw JOIN first ON uw.user_id = first.user_id GROUP BY uw.week_start),
v AS (SELECT week_start, COUNT(DISTINCT user_pseudo_id) AS visitors FROM ev GROUP BY week_start)
SELECT v.week_start, v.visitors, COALESCE(u.signed_in_users, 0) AS signed_in_users, COALESCE(u.new_users, 0) AS new_users,
       COALESCE(u.signed_in_users, 0) - COALESCE(u.new_users, 0) AS returning_users
FROM v LEFT JOIN u ON v.week_start = u.week_start
