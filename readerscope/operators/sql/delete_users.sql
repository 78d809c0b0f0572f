-- Row counts before and after deleting every unregistered user.
WITH req AS (SELECT DISTINCT user_id FROM users WHERE NOT is_registered)
SELECT table_name, rows_before, rows_removed, rows_nulled, rows_before - rows_removed AS rows_after FROM (
  SELECT 'users' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)) AS rows_removed, 0 AS rows_nulled FROM users
  UNION ALL SELECT 'web_events', COUNT(*), 0, COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)) FROM web_events
  UNION ALL SELECT 'identity_bridge', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM identity_bridge
  UNION ALL SELECT 'subscriptions', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM subscriptions
  UNION ALL SELECT 'subscription_updates', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM subscription_updates
  UNION ALL SELECT 'newsletter', COUNT(*), 0, COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)) FROM newsletter
  UNION ALL SELECT 'push_subscribers', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM push_subscribers
  UNION ALL SELECT 'social_events', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM social_events
  UNION ALL SELECT 'affiliate_clicks', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM affiliate_clicks
  UNION ALL SELECT 'demographics', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM demographics
  UNION ALL SELECT 'feature_store', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM req)), 0 FROM feature_store)
