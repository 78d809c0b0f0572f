-- Distinct events with anonymous ones attributed through the bridge.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events),
br AS (SELECT user_pseudo_id, MIN(user_id) AS bridge_user FROM identity_bridge GROUP BY user_pseudo_id)
SELECT ev.event_id, COALESCE(ev.user_id, br.bridge_user) AS user_id, ev.user_pseudo_id, ev.event_name,
       ev.event_date, ev.event_timestamp, ev.session_id, ev.device_category, ev.page_category, ev.page_path,
       ev.engagement_time_msec, ev.is_bounce, ev.created_at,
       ev.user_id IS NULL AND br.bridge_user IS NOT NULL AS stitched
FROM ev LEFT JOIN br ON ev.user_pseudo_id = br.user_pseudo_id
