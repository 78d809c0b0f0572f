-- Exact row count of every stored table.
SELECT 'users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'web_events', COUNT(*) FROM web_events
UNION ALL SELECT 'identity_bridge', COUNT(*) FROM identity_bridge
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'subscription_updates', COUNT(*) FROM subscription_updates
UNION ALL SELECT 'newsletter', COUNT(*) FROM newsletter
UNION ALL SELECT 'push_subscribers', COUNT(*) FROM push_subscribers
UNION ALL SELECT 'social_events', COUNT(*) FROM social_events
UNION ALL SELECT 'affiliate_clicks', COUNT(*) FROM affiliate_clicks
UNION ALL SELECT 'demographics', COUNT(*) FROM demographics
UNION ALL SELECT 'feature_store', COUNT(*) FROM feature_store
