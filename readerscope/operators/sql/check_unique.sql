-- Distinct non-null key values that occur in more than one row.
SELECT 'unique' AS "check", subject, CAST(n AS DOUBLE) AS observed, '0' AS expected, n = 0 AS passed FROM (
  SELECT 'users.user_id' AS subject, (SELECT COUNT(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS n
  UNION ALL SELECT 'users.email', (SELECT COUNT(*) FROM (SELECT email FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'web_events.event_id', (SELECT COUNT(*) FROM (SELECT event_id FROM web_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'identity_bridge.bridge_id', (SELECT COUNT(*) FROM (SELECT bridge_id FROM identity_bridge WHERE bridge_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'identity_bridge.user_pseudo_id', (SELECT COUNT(*) FROM (SELECT user_pseudo_id FROM identity_bridge WHERE user_pseudo_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'subscriptions.subscription_id', (SELECT COUNT(*) FROM (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'subscriptions.billing_customer_id', (SELECT COUNT(*) FROM (SELECT billing_customer_id FROM subscriptions WHERE billing_customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'newsletter.record_id', (SELECT COUNT(*) FROM (SELECT record_id FROM newsletter WHERE record_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'push_subscribers.subscriber_id', (SELECT COUNT(*) FROM (SELECT subscriber_id FROM push_subscribers WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'push_subscribers.external_id', (SELECT COUNT(*) FROM (SELECT external_id FROM push_subscribers WHERE external_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'social_events.engagement_id', (SELECT COUNT(*) FROM (SELECT engagement_id FROM social_events WHERE engagement_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'affiliate_clicks.click_id', (SELECT COUNT(*) FROM (SELECT click_id FROM affiliate_clicks WHERE click_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'demographics.demo_id', (SELECT COUNT(*) FROM (SELECT demo_id FROM demographics WHERE demo_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'demographics.user_id', (SELECT COUNT(*) FROM (SELECT user_id FROM demographics WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'feature_store.user_id', (SELECT COUNT(*) FROM (SELECT user_id FROM feature_store WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)))
