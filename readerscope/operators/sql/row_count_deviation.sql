-- Distinct ids per source and load day against the previous load day.
WITH d AS (
  SELECT 'web_events' AS source, CAST(created_at AS DATE) AS load_date, COUNT(DISTINCT event_id) AS rows FROM web_events GROUP BY 2
  UNION ALL SELECT 'social_events', CAST(created_at AS DATE), COUNT(DISTINCT engagement_id) FROM social_events GROUP BY 2
  UNION ALL SELECT 'affiliate_clicks', CAST(created_at AS DATE), COUNT(DISTINCT click_id) FROM affiliate_clicks GROUP BY 2),
l AS (SELECT *, LAG(rows) OVER (PARTITION BY source ORDER BY load_date) AS previous_rows FROM d)
SELECT source, load_date, rows, previous_rows,
       CASE WHEN previous_rows > 0 THEN ABS(rows - previous_rows)::DOUBLE / previous_rows END AS deviation,
       COALESCE(CASE WHEN previous_rows > 0 THEN ABS(rows - previous_rows)::DOUBLE / previous_rows END > 0.20, FALSE)
           AS flagged
FROM l
