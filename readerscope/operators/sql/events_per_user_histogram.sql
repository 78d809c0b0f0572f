-- Anonymous visitors bucketed by their number of distinct events.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events),
per AS (SELECT user_pseudo_id, COUNT(*) AS n FROM ev GROUP BY user_pseudo_id)
SELECT CASE WHEN n < 50 THEN '0-49' WHEN n < 100 THEN '50-99' WHEN n < 200 THEN '100-199'
            WHEN n < 500 THEN '200-499' ELSE '500+' END AS events_bucket,
       COUNT(*) AS user_count
FROM per GROUP BY 1
