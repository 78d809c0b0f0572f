-- Newsletters that a reader doesn't take, ranked by their share within the reader's persona.
WITH profiles AS (
-- Accepted email profiles; unlinked ones resolved by trimmed, lower-cased email.
WITH ok AS (
    SELECT * FROM newsletter n
    WHERE record_id IS NOT NULL AND email IS NOT NULL AND newsletter_count IS NOT NULL AND open_rate IS NOT NULL
      AND click_through_rate IS NOT NULL AND email_engagement_score IS NOT NULL
      AND nl_sports_alerts IS NOT NULL AND nl_morning_report IS NOT NULL AND nl_page_six_daily IS NOT NULL
      AND nl_celebrity_news IS NOT NULL AND nl_evening_update IS NOT NULL AND nl_post_opinion IS NOT NULL
      AND nl_breaking_news IS NOT NULL AND nl_real_estate IS NOT NULL AND nl_tech_news IS NOT NULL
      AND nl_lifestyle_weekly IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
      AND (engagement_tier IS NULL OR engagement_tier IN ('low', 'medium', 'high'))
      AND LENGTH(email) <= 254
      AND (user_id IS NULL OR user_id IN (SELECT user_id FROM users))),
by_email AS (SELECT LOWER(TRIM(email)) AS e, MIN(user_id) AS uid FROM users GROUP BY 1)
SELECT record_id, COALESCE(ok.user_id, by_email.uid) AS user_id, email, newsletter_count, open_rate,
       click_through_rate, email_engagement_score, engagement_tier, subscribed_newsletters, nl_sports_alerts,
       nl_morning_report, nl_page_six_daily, nl_celebrity_news, nl_evening_update, nl_post_opinion,
       nl_breaking_news, nl_real_estate, nl_tech_news, nl_lifestyle_weekly, last_synced_at, created_at, updated_at
FROM ok LEFT JOIN by_email ON LOWER(TRIM(ok.email)) = by_email.e
), readers AS (
    SELECT p.user_id, f.persona_label, BOOL_OR(nl_sports_alerts) AS nl_sports_alerts, BOOL_OR(nl_morning_report) AS nl_morning_report,
           BOOL_OR(nl_page_six_daily) AS nl_page_six_daily, BOOL_OR(nl_celebrity_news) AS nl_celebrity_news,
           BOOL_OR(nl_evening_update) AS nl_evening_update, BOOL_OR(nl_post_opinion) AS nl_post_opinion,
           BOOL_OR(nl_breaking_news) AS nl_breaking_news, BOOL_OR(nl_real_estate) AS nl_real_estate,
           BOOL_OR(nl_tech_news) AS nl_tech_news, BOOL_OR(nl_lifestyle_weekly) AS nl_lifestyle_weekly
    FROM (SELECT DISTINCT * FROM profiles) p
    JOIN (SELECT user_id, persona_label FROM feature_store WHERE persona_label IS NOT NULL) f ON f.user_id = p.user_id
    GROUP BY ALL),
long AS (UNPIVOT readers ON nl_sports_alerts, nl_morning_report, nl_page_six_daily, nl_celebrity_news, nl_evening_update,
                            nl_post_opinion, nl_breaking_news, nl_real_estate, nl_tech_news, nl_lifestyle_weekly
         INTO NAME newsletter VALUE taken),
shares AS (SELECT persona_label, newsletter, AVG(CAST(taken AS INTEGER)) AS persona_share FROM long GROUP BY ALL),
flags AS (SELECT UNNEST(['nl_sports_alerts', 'nl_morning_report', 'nl_page_six_daily', 'nl_celebrity_news',
                         'nl_evening_update', 'nl_post_opinion', 'nl_breaking_news', 'nl_real_estate', 'nl_tech_news',
                         'nl_lifestyle_weekly']) AS newsletter, UNNEST(RANGE(10)) AS place)
SELECT user_id, newsletter, persona_share,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY persona_share DESC, place) AS INTEGER) AS rank
FROM long JOIN shares USING (persona_label, newsletter) JOIN flags USING (newsletter) WHERE NOT taken
