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
