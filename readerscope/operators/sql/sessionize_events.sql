-- Visits over all events: runs of events without a session join a neighbouring session within 30 minutes.
WITH e AS (SELECT DISTINCT event_id, user_pseudo_id, session_id, user_id, event_timestamp AS ts, engagement_time_msec FROM web_events),
n AS (SELECT *, LAG(ts) OVER w AS before_ts, LAG(session_id) OVER w AS before_session,
             LEAD(ts) OVER w AS after_ts, LEAD(session_id) OVER w AS after_session
      FROM e WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts, event_id)),
r AS (SELECT *, SUM(CASE WHEN session_id IS NULL AND before_session IS NULL AND before_ts IS NOT NULL
                              AND ts - before_ts <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_pseudo_id ORDER BY ts, event_id) AS run FROM n),
j AS (SELECT *, COALESCE(session_id,
                         FIRST(CASE WHEN ts - before_ts <= INTERVAL 30 MINUTE THEN before_session END) OVER w,
                         LAST(CASE WHEN after_ts - ts <= INTERVAL 30 MINUTE THEN after_session END) OVER w) AS visit
      FROM r WINDOW w AS (PARTITION BY user_pseudo_id, run ORDER BY ts, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT user_pseudo_id, visit AS session_id, MIN(ts) AS first_event_at, MAX(ts) AS last_event_at, MIN(user_id) AS user_id,
       COUNT(*) AS event_count, COUNT(*) FILTER (WHERE session_id IS NULL) AS added_events,
       CAST(SUM(engagement_time_msec) AS BIGINT) AS total_engagement_msec,
       COALESCE(COUNT(*) = 1 AND SUM(engagement_time_msec) < 10000, FALSE) AS bounced
FROM j GROUP BY user_pseudo_id, visit, CASE WHEN visit IS NULL THEN run END
