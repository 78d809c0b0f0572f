-- Rows without a user id, per table.
SELECT 'null_keys' AS "check", t AS subject, CAST(n AS DOUBLE) AS observed, '0' AS expected, n = 0 AS passed
FROM (SELECT 'users' AS t, COUNT(*) FILTER (WHERE user_id IS NULL) AS n FROM users
      UNION ALL SELECT 'subscriptions', COUNT(*) FILTER (WHERE user_id IS NULL) FROM subscriptions
      UNION ALL SELECT 'social_events', COUNT(*) FILTER (WHERE user_id IS NULL) FROM social_events
      UNION ALL SELECT 'push_subscribers', COUNT(*) FILTER (WHERE user_id IS NULL) FROM push_subscribers
      UNION ALL SELECT 'affiliate_clicks', COUNT(*) FILTER (WHERE user_id IS NULL) FROM affiliate_clicks
      UNION ALL SELECT 'demographics', COUNT(*) FILTER (WHERE user_id IS NULL) FROM demographics
      UNION ALL SELECT 'newsletter', COUNT(*) FILTER (WHERE user_id IS NULL) FROM newsletter)
