-- Violations of cross-column rules, per rule.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events),
sess AS (SELECT user_pseudo_id, session_id, BOOL_OR(is_bounce) AS b, COUNT(*) AS n
         FROM ev WHERE session_id IS NOT NULL GROUP BY 1, 2)
SELECT 'invariant' AS "check", subject, CAST(n AS DOUBLE) AS observed, '0' AS expected, n = 0 AS passed FROM (
  SELECT 'account_age_range' AS subject, COUNT(*) FILTER (WHERE NOT (account_age_days BETWEEN 1 AND 3650)) AS n FROM users
  UNION ALL SELECT 'users_hash_format', COUNT(*) FILTER (WHERE hashed_email IS NOT NULL AND NOT regexp_full_match(hashed_email, '[0-9a-f]{64}')) FROM users
  UNION ALL SELECT 'demographics_hash_format', COUNT(*) FILTER (WHERE hashed_email IS NOT NULL AND NOT regexp_full_match(hashed_email, '[0-9a-f]{64}')) FROM demographics
  UNION ALL SELECT 'future_events', COUNT(*) FILTER (WHERE event_timestamp > TIMESTAMP '2026-06-01 00:00:00') FROM ev
  UNION ALL SELECT 'bounce_single_event', COUNT(*) FILTER (WHERE b AND n > 1) FROM sess
  UNION ALL SELECT 'newsletter_count_flags', COUNT(*) FILTER (WHERE newsletter_count <> nl_sports_alerts::INT + nl_morning_report::INT + nl_page_six_daily::INT + nl_celebrity_news::INT + nl_evening_update::INT + nl_post_opinion::INT) FROM newsletter
  UNION ALL SELECT 'newsletter_score_rate', COUNT(*) FILTER (WHERE email_engagement_score <> CASE WHEN open_rate < 0.15 THEN 0 WHEN open_rate < 0.35 THEN 1 ELSE 2 END) FROM newsletter
  UNION ALL SELECT 'newsletter_rate_range', COUNT(*) FILTER (WHERE open_rate < 0 OR open_rate > 1 OR click_through_rate < 0 OR click_through_rate > 1) FROM newsletter)
