-- Distinct events against 5 and 500 times the covered users (floor of 95% of users).
WITH v AS (SELECT (SELECT (COUNT(*) * 95) // 100 FROM users) AS c,
                  (SELECT COUNT(DISTINCT event_id) FROM web_events) AS e)
SELECT 'event_volume' AS "check", 'web_events' AS subject, CAST(e AS DOUBLE) AS observed,
       '[' || CAST(5 * c AS VARCHAR) || ', ' || CAST(500 * c AS VARCHAR) || ']' AS expected,
       e BETWEEN 5 * c AND 500 * c AS passed
FROM v
