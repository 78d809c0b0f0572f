-- Labelled readers and their recent page views by persona, age band and push opt-in.
WITH matched AS (
-- Gated, resolved match file with at most one row per user.
WITH ok AS (
    SELECT *, match_confidence < 0.700 AS ex FROM demographics
    WHERE demo_id IS NOT NULL AND hashed_email IS NOT NULL AND match_confidence IS NOT NULL
      AND match_date IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL),
keys AS (SELECT sha256(LOWER(TRIM(email))) AS k, MIN(user_id) AS uid FROM users GROUP BY 1),
cand AS (SELECT ok.*, COALESCE(ok.user_id, keys.uid) AS candidate
         FROM ok LEFT JOIN keys ON LOWER(ok.hashed_email) = keys.k),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY candidate
                                        ORDER BY match_confidence DESC, match_date DESC, demo_id) AS rk
           FROM cand)
SELECT demo_id,
       CASE WHEN candidate IS NOT NULL AND rk = 1 THEN candidate END AS user_id,
       hashed_email, match_confidence, ex AS excluded,
       CASE WHEN NOT ex AND age_range IN ('age_18_24', 'age_25_34', 'age_35_44', 'age_45_54', 'age_55_64',
                                          'age_65_plus') THEN age_range END AS age_range,
       CASE WHEN NOT ex AND gender IN ('m', 'f', 'non_binary', 'unknown') THEN gender END AS gender,
       CASE WHEN NOT ex AND income_range IN ('lt_30k', 'range_30_50k', 'range_50_75k', 'range_75_100k',
                                             'range_100_150k', 'gt_150k') THEN income_range END AS income_range,
       CASE WHEN NOT ex THEN has_children END AS has_children,
       CASE WHEN NOT ex AND home_ownership IN ('owner', 'renter', 'unknown') THEN home_ownership END
           AS home_ownership,
       CASE WHEN NOT ex AND education IN ('high_school', 'some_college', 'bachelors', 'graduate') THEN education END
           AS education,
       CASE WHEN NOT ex THEN address_state END AS address_state,
       CASE WHEN NOT ex THEN address_zip END AS address_zip,
       match_date, created_at, updated_at
FROM ranked
), br AS (SELECT user_pseudo_id, MIN(user_id) AS bridge_user FROM identity_bridge GROUP BY user_pseudo_id),
v AS (SELECT COALESCE(e.user_id, br.bridge_user) AS user_id, COUNT(DISTINCT e.event_id) AS views
      FROM web_events e LEFT JOIN br USING (user_pseudo_id)
      WHERE e.event_name = 'page_view' AND e.event_timestamp >= TIMESTAMP '2026-05-02' AND e.event_timestamp < TIMESTAMP '2026-06-01'
      GROUP BY ALL),
p AS (SELECT DISTINCT user_id FROM push_subscribers WHERE push_opted_in AND push_is_active)
SELECT f.persona_label, m.age_range, p.user_id IS NOT NULL AS push_opted_in, COUNT(*) AS readers, COUNT(v.views) AS active_readers,
       CAST(COALESCE(SUM(v.views), 0) AS BIGINT) AS page_views
FROM feature_store f LEFT JOIN matched m ON m.user_id = f.user_id LEFT JOIN p ON p.user_id = f.user_id
LEFT JOIN v ON v.user_id = f.user_id
WHERE f.persona_label IS NOT NULL GROUP BY ALL
