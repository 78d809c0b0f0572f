-- Distinct-user coverage of web activity and usable demographics.
WITH v AS (
    SELECT (SELECT COUNT(*) FROM users) AS u,
           (SELECT COUNT(*) FROM users WHERE user_id IN (SELECT user_id FROM web_events WHERE user_id IS NOT NULL)) AS w,
           (SELECT COUNT(*) FROM users WHERE user_id IN (SELECT user_id FROM demographics WHERE NOT excluded)) AS d)
SELECT 'coverage' AS "check", 'web' AS subject, w / u AS observed, '>= 0.90' AS expected, w / u >= 0.90 AS passed FROM v
UNION ALL
SELECT 'coverage', 'demographics', d / u, '>= 0.60', d / u >= 0.60 FROM v
