-- Weekly loads: delivered, repeated, rejected, appended and late ids of each source and week, and the ids stored since.
WITH ok AS (
    SELECT 'web_events' AS source, event_id AS id FROM (
-- Distinct web events that pass every declared constraint.
SELECT DISTINCT e.event_id, e.user_id, e.user_pseudo_id, e.event_name, e.event_date, e.event_timestamp, e.session_id,
       e.device_category, e.page_category, e.page_path, e.engagement_time_msec, e.is_bounce, e.created_at
FROM web_events e
WHERE e.event_id IS NOT NULL AND e.user_pseudo_id IS NOT NULL AND e.event_name IS NOT NULL
  AND e.event_date IS NOT NULL AND e.event_timestamp IS NOT NULL AND e.engagement_time_msec IS NOT NULL
  AND e.is_bounce IS NOT NULL AND e.created_at IS NOT NULL
  AND (e.device_category IS NULL OR e.device_category IN ('desktop', 'mobile', 'tablet'))
  AND (e.page_category IS NULL OR e.page_category IN ('sports', 'entertainment', 'celebrity', 'business',
       'lifestyle', 'world_news', 'opinion', 'shopping', 'us_news', 'page_six'))
  AND COALESCE(LENGTH(e.user_pseudo_id), 0) <= 64 AND COALESCE(LENGTH(e.session_id), 0) <= 64
  AND COALESCE(LENGTH(e.event_name), 0) <= 100 AND COALESCE(LENGTH(e.event_id), 0) <= 100
  AND COALESCE(LENGTH(e.device_category), 0) <= 50 AND COALESCE(LENGTH(e.page_category), 0) <= 50
  AND (e.user_id IS NULL OR e.user_id IN (SELECT user_id FROM users))
) UNION SELECT 'social_events', CAST(engagement_id AS VARCHAR) FROM (
-- Distinct engagements that pass every declared constraint.
SELECT DISTINCT s.*
FROM social_events s
WHERE s.engagement_id IS NOT NULL AND s.user_id IS NOT NULL AND s.event_type IS NOT NULL
  AND s.engaged_at IS NOT NULL AND s.created_at IS NOT NULL
  AND s.event_type IN ('comment', 'like', 'share')
  AND COALESCE(LENGTH(s.content_id), 0) <= 100 AND COALESCE(LENGTH(s.content_category), 0) <= 50
  AND s.user_id IN (SELECT user_id FROM users)
) UNION SELECT 'affiliate_clicks', CAST(click_id AS VARCHAR) FROM (
-- Distinct clicks that pass every declared constraint.
SELECT DISTINCT c.*
FROM affiliate_clicks c
WHERE c.click_id IS NOT NULL AND c.user_id IS NOT NULL AND c.advertiser_id IS NOT NULL
  AND c.click_timestamp IS NOT NULL AND c.converted IS NOT NULL AND c.created_at IS NOT NULL
  AND (c.product_category IS NULL OR c.product_category IN ('electronics', 'fashion', 'home', 'beauty',
       'sports_gear', 'books', 'travel'))
  AND COALESCE(LENGTH(c.advertiser_id), 0) <= 100 AND COALESCE(LENGTH(c.transaction_id), 0) <= 100
  AND c.user_id IN (SELECT user_id FROM users)
)), d AS (
    SELECT 'web_events' AS source, event_id AS id, created_at, event_timestamp AS happened FROM web_events
    UNION ALL SELECT 'social_events', CAST(engagement_id AS VARCHAR), created_at, engaged_at FROM social_events
    UNION ALL SELECT 'affiliate_clicks', CAST(click_id AS VARCHAR), created_at, click_timestamp FROM affiliate_clicks),
w AS (SELECT d.source, CAST(DATE_TRUNC('week', created_at) AS DATE) AS week_start, COUNT(*) AS delivered,
             COUNT(*) - COUNT(DISTINCT d.id) AS repeated, COUNT(DISTINCT d.id) - COUNT(DISTINCT ok.id) AS rejected,
             COUNT(DISTINCT ok.id) AS appended, COUNT(DISTINCT CASE WHEN created_at > happened + INTERVAL 7 DAY THEN ok.id END) AS late
      FROM d LEFT JOIN ok ON ok.source = d.source AND ok.id = d.id GROUP BY ALL)
SELECT *, CAST(SUM(appended) OVER (PARTITION BY source ORDER BY week_start) AS BIGINT) AS stored_after FROM w
