-- Web events by page category with share.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events),
g AS (SELECT page_category, COUNT(*) AS events FROM ev GROUP BY page_category)
SELECT page_category, events,
       CAST((2000 * events + SUM(events) OVER ()) // (2 * SUM(events) OVER ()) AS DOUBLE) / 10 AS pct
FROM g
