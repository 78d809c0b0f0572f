-- Clicks by the category of the reader's last page view at or before the click.
WITH br AS (SELECT user_pseudo_id, MIN(user_id) AS bridge_user FROM identity_bridge GROUP BY user_pseudo_id),
v AS (SELECT DISTINCT e.event_id, COALESCE(e.user_id, br.bridge_user) AS user_id, e.event_timestamp, e.page_category
      FROM web_events e LEFT JOIN br USING (user_pseudo_id) WHERE e.event_name = 'page_view'),
m AS (SELECT c.ctid, v.event_id, v.page_category,
             ROW_NUMBER() OVER (PARTITION BY c.ctid ORDER BY v.event_timestamp DESC, v.event_id) AS rk
      FROM (SELECT *, ROW_NUMBER() OVER () AS ctid FROM affiliate_clicks) c
      LEFT JOIN v ON v.user_id = c.user_id AND v.event_timestamp <= c.click_timestamp),
c AS (SELECT *, ROW_NUMBER() OVER () AS ctid FROM affiliate_clicks)
SELECT m.page_category, m.event_id IS NOT NULL AS viewed, COUNT(*) AS clicks,
       COUNT(*) FILTER (WHERE converted) AS conversions,
       CAST(COALESCE(SUM(transaction_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM c JOIN m ON c.ctid = m.ctid AND m.rk = 1 GROUP BY ALL
