-- Stored rows whose non-null coded value is outside its list.
SELECT 'domain' AS "check", subject, CAST(n AS DOUBLE) AS observed, '0' AS expected, n = 0 AS passed FROM (
  SELECT 'web_events.device_category' AS subject, COUNT(*) FILTER (WHERE device_category NOT IN ('desktop', 'mobile', 'tablet')) AS n FROM web_events
  UNION ALL SELECT 'web_events.page_category', COUNT(*) FILTER (WHERE page_category NOT IN ('sports', 'entertainment', 'celebrity', 'business', 'lifestyle', 'world_news', 'opinion', 'shopping', 'us_news', 'page_six')) FROM web_events
  UNION ALL SELECT 'subscriptions.plan_id', COUNT(*) FILTER (WHERE plan_id NOT IN ('sports_plus', 'home_delivery', 'digital_all_access')) FROM subscriptions
  UNION ALL SELECT 'subscriptions.status', COUNT(*) FILTER (WHERE status NOT IN ('active', 'canceled', 'past_due')) FROM subscriptions
  UNION ALL SELECT 'subscriptions.payment_method', COUNT(*) FILTER (WHERE payment_method NOT IN ('credit_card', 'paypal')) FROM subscriptions
  UNION ALL SELECT 'newsletter.engagement_tier', COUNT(*) FILTER (WHERE engagement_tier NOT IN ('low', 'medium', 'high')) FROM newsletter
  UNION ALL SELECT 'push_subscribers.platform', COUNT(*) FILTER (WHERE platform NOT IN ('web_desktop', 'web_mobile', 'ios', 'android')) FROM push_subscribers
  UNION ALL SELECT 'social_events.event_type', COUNT(*) FILTER (WHERE event_type NOT IN ('comment', 'like', 'share')) FROM social_events
  UNION ALL SELECT 'affiliate_clicks.product_category', COUNT(*) FILTER (WHERE product_category NOT IN ('electronics', 'fashion', 'home', 'beauty', 'sports_gear', 'books', 'travel')) FROM affiliate_clicks
  UNION ALL SELECT 'demographics.age_range', COUNT(*) FILTER (WHERE age_range NOT IN ('age_18_24', 'age_25_34', 'age_35_44', 'age_45_54', 'age_55_64', 'age_65_plus')) FROM demographics
  UNION ALL SELECT 'demographics.gender', COUNT(*) FILTER (WHERE gender NOT IN ('m', 'f', 'non_binary', 'unknown')) FROM demographics
  UNION ALL SELECT 'demographics.income_range', COUNT(*) FILTER (WHERE income_range NOT IN ('lt_30k', 'range_30_50k', 'range_50_75k', 'range_75_100k', 'range_100_150k', 'gt_150k')) FROM demographics
  UNION ALL SELECT 'demographics.home_ownership', COUNT(*) FILTER (WHERE home_ownership NOT IN ('owner', 'renter', 'unknown')) FROM demographics
  UNION ALL SELECT 'demographics.education', COUNT(*) FILTER (WHERE education NOT IN ('high_school', 'some_college', 'bachelors', 'graduate')) FROM demographics
  UNION ALL SELECT 'feature_store.algorithm_used', COUNT(*) FILTER (WHERE algorithm_used NOT IN ('kmeans', 'bisecting_kmeans', 'gmm', 'hdbscan', 'ensemble')) FROM feature_store)
