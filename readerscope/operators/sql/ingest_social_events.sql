-- Distinct engagements that pass every declared constraint.
SELECT DISTINCT s.*
FROM social_events s
WHERE s.engagement_id IS NOT NULL AND s.user_id IS NOT NULL AND s.event_type IS NOT NULL
  AND s.engaged_at IS NOT NULL AND s.created_at IS NOT NULL
  AND s.event_type IN ('comment', 'like', 'share')
  AND COALESCE(LENGTH(s.content_id), 0) <= 100 AND COALESCE(LENGTH(s.content_category), 0) <= 50
  AND s.user_id IN (SELECT user_id FROM users)
