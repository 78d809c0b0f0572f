-- Rows per source whose user id matches no user (a null id is an orphan).
SELECT 'subscriptions' AS source, COUNT(*) AS orphan_rows FROM subscriptions s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'newsletter', COUNT(*) FROM newsletter s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'push_subscribers', COUNT(*) FROM push_subscribers s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'social_events', COUNT(*) FROM social_events s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'affiliate_clicks', COUNT(*) FROM affiliate_clicks s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'demographics', COUNT(*) FROM demographics s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'feature_store', COUNT(*) FROM feature_store s
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
