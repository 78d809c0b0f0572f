-- Accepted push opt-ins, latest per subscriber, resolved through the trimmed external id.
WITH ok AS (
    SELECT * FROM push_subscribers
    WHERE subscriber_id IS NOT NULL AND user_id IS NOT NULL AND external_id IS NOT NULL AND platform IS NOT NULL
      AND push_opted_in IS NOT NULL AND push_is_active IS NOT NULL AND opted_in_at IS NOT NULL
      AND push_open_count IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
      AND platform IN ('web_desktop', 'web_mobile', 'ios', 'android') AND LENGTH(external_id) <= 100
      AND user_id IN (SELECT user_id FROM users)),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY subscriber_id ORDER BY updated_at DESC) AS rk
                          FROM ok) WHERE rk = 1)
SELECT l.subscriber_id, l.user_id, l.external_id, l.platform, l.push_opted_in, l.push_is_active, l.opted_in_at,
       l.opted_out_at, l.last_push_sent_at, l.push_open_count, l.created_at, l.updated_at,
       (SELECT MIN(u.user_id) FROM users u WHERE CAST(u.user_id AS VARCHAR) = TRIM(l.external_id)) AS resolved_user_id
FROM latest l
