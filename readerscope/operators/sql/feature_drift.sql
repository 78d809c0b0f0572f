-- Relative change of each model feature's mean between the stored table and this week's build.
WITH ev AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL),
web AS (SELECT user_id, COUNT(*) AS n, COUNT(DISTINCT session_id) AS s, COUNT(DISTINCT event_date) AS days,
               COUNT(DISTINCT CASE WHEN is_bounce THEN session_id END) AS bounced,
               SUM(engagement_time_msec) AS eng, COUNT(engagement_time_msec) AS eng_n,
               COUNT(*) FILTER (WHERE device_category = 'mobile') AS mob,
               COUNT(*) FILTER (WHERE device_category = 'desktop') AS desk,
               COUNT(*) FILTER (WHERE page_category = 'sports') AS n_sports,
               COUNT(*) FILTER (WHERE page_category = 'entertainment') AS n_entertainment,
               COUNT(*) FILTER (WHERE page_category = 'celebrity') AS n_celebrity,
               COUNT(*) FILTER (WHERE page_category = 'shopping') AS n_shopping,
               COUNT(*) FILTER (WHERE page_category = 'opinion') AS n_opinion,
               COUNT(*) FILTER (WHERE page_category = 'world_news') AS n_world_news,
               COUNT(*) FILTER (WHERE page_category = 'business') AS n_business,
               COUNT(*) FILTER (WHERE page_category = 'lifestyle') AS n_lifestyle,
               MAX(event_date) AS last_date
        FROM ev GROUP BY user_id),
subs AS (SELECT user_id, BOOL_OR(status = 'active') AS has_sub,
                COALESCE(MAX(CASE WHEN status = 'active' THEN amount END), 0) AS amount,
                MAX(billing_cycle_count) AS cycles,
                MAX(CASE WHEN status IN ('active', 'past_due') AND next_billing_date IS NOT NULL
                         THEN next_billing_date - DATE '2026-06-01' ELSE 0 END) AS renew
         FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id),
nl AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, record_id DESC) AS rk
                      FROM newsletter WHERE user_id IS NOT NULL) WHERE rk = 1),
soc AS (SELECT user_id, COUNT(*) FILTER (WHERE event_type = 'comment') AS c,
               COUNT(*) FILTER (WHERE event_type = 'like') AS l, COUNT(*) FILTER (WHERE event_type = 'share') AS sh
        FROM (SELECT DISTINCT * FROM social_events WHERE user_id IS NOT NULL) GROUP BY user_id),
com AS (SELECT user_id, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE converted) AS txns,
               COALESCE(SUM(transaction_amount), 0) AS revenue, COUNT(DISTINCT advertiser_id) AS advertisers
        FROM (SELECT DISTINCT * FROM affiliate_clicks WHERE user_id IS NOT NULL) GROUP BY user_id),
dem AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY match_confidence DESC,
                                                                 match_date DESC, demo_id) AS rk
                       FROM demographics WHERE user_id IS NOT NULL AND NOT excluded) WHERE rk = 1),
j AS (SELECT u.user_id, u.created_at AS user_created_at,
             COALESCE(web.n, 0) AS n, COALESCE(web.s, 0) AS s, COALESCE(web.days, 0) AS days,
             COALESCE(web.bounced, 0) AS bounced, web.eng, COALESCE(web.eng_n, 0) AS eng_n,
             COALESCE(web.mob, 0) AS mob, COALESCE(web.desk, 0) AS desk, COALESCE(web.n_sports, 0) AS n_sports, COALESCE(web.n_entertainment, 0) AS n_entertainment, COALESCE(web.n_celebrity, 0) AS n_celebrity, COALESCE(web.n_shopping, 0) AS n_shopping, COALESCE(web.n_opinion, 0) AS n_opinion, COALESCE(web.n_world_news, 0) AS n_world_news, COALESCE(web.n_business, 0) AS n_business, COALESCE(web.n_lifestyle, 0) AS n_lifestyle, web.last_date,
             COALESCE(subs.has_sub, FALSE) AS has_sub, COALESCE(subs.amount, 0) AS amount,
             COALESCE(subs.cycles, 0) AS cycles, COALESCE(subs.renew, 0) AS renew,
             COALESCE(nl.newsletter_count, 0) AS newsletter_count, COALESCE(nl.open_rate, 0) AS open_rate,
             COALESCE(nl.click_through_rate, 0) AS click_through_rate,
             COALESCE(nl.email_engagement_score, 0) AS email_engagement_score, COALESCE(nl.nl_sports_alerts, FALSE) AS nl_sports_alerts, COALESCE(nl.nl_morning_report, FALSE) AS nl_morning_report, COALESCE(nl.nl_page_six_daily, FALSE) AS nl_page_six_daily, COALESCE(nl.nl_celebrity_news, FALSE) AS nl_celebrity_news, COALESCE(nl.nl_evening_update, FALSE) AS nl_evening_update, COALESCE(nl.nl_post_opinion, FALSE) AS nl_post_opinion,
             COALESCE(soc.c, 0) AS c, COALESCE(soc.l, 0) AS l, COALESCE(soc.sh, 0) AS sh,
             COALESCE(com.clicks, 0) AS clicks, COALESCE(com.txns, 0) AS txns, COALESCE(com.revenue, 0) AS revenue,
             COALESCE(com.advertisers, 0) AS advertisers, dem.age_range, dem.income_range,
             COALESCE(dem.has_children, FALSE) AS has_children
      FROM users u LEFT JOIN web ON web.user_id = u.user_id LEFT JOIN subs ON subs.user_id = u.user_id
      LEFT JOIN nl ON nl.user_id = u.user_id LEFT JOIN soc ON soc.user_id = u.user_id
      LEFT JOIN com ON com.user_id = u.user_id LEFT JOIN dem ON dem.user_id = u.user_id),
cur_wide AS (SELECT AVG(s) AS total_sessions,
       AVG(n) AS total_pageviews,
       AVG(days) AS active_days,
       AVG(CAST(CASE WHEN eng_n = 0 THEN 0 ELSE ((2 * eng * 100 + eng_n * 1000) // (2 * eng_n * 1000)) / 100.0 END AS DECIMAL(10,2))) AS avg_session_duration,
       AVG(CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * n * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(8,4))) AS avg_pages_per_session,
       AVG(CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * bounced * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(5,4))) AS bounce_rate,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * mob * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS mobile_ratio,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * desk * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS desktop_ratio,
       AVG(CAST(CASE WHEN s = 0 THEN 0 ELSE ((2 * n * 10000 + s) // (2 * s)) / 10000.0 END AS DECIMAL(8,4))) AS pageviews_per_session,
       AVG(COALESCE(DATE '2026-06-01' - last_date, 365)) AS days_since_last_visit,
       AVG(DATE '2026-06-01' - CAST(user_created_at AS DATE)) AS account_age_days,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_sports * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_sports,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_entertainment * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_entertainment,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_celebrity * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_celebrity,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_shopping * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_shopping,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_opinion * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_opinion,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_world_news * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_world_news,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_business * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_business,
       AVG(CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * n_lifestyle * 10000 + n) // (2 * n)) / 10000.0 END AS DECIMAL(5,4))) AS ratio_lifestyle,
       AVG(CAST(has_sub AS INTEGER)) AS has_subscription,
       AVG(amount) AS subscription_amount,
       AVG(cycles) AS total_billing_cycles,
       AVG(renew) AS days_until_renewal,
       AVG(newsletter_count) AS newsletter_count,
       AVG(CAST(LEAST(GREATEST(open_rate, 0), 1) AS DECIMAL(5,4))) AS open_rate,
       AVG(CAST(LEAST(GREATEST(click_through_rate, 0), 1) AS DECIMAL(5,4))) AS click_through_rate,
       AVG(email_engagement_score) AS email_engagement_score,
       AVG(CAST(nl_sports_alerts AS INTEGER)) AS nl_sports_alerts,
       AVG(CAST(nl_morning_report AS INTEGER)) AS nl_morning_report,
       AVG(CAST(nl_page_six_daily AS INTEGER)) AS nl_page_six_daily,
       AVG(CAST(nl_celebrity_news AS INTEGER)) AS nl_celebrity_news,
       AVG(CAST(nl_evening_update AS INTEGER)) AS nl_evening_update,
       AVG(CAST(nl_post_opinion AS INTEGER)) AS nl_post_opinion,
       AVG(c) AS total_comments,
       AVG(l) AS total_likes_given,
       AVG(sh) AS total_shares,
       AVG(3 * c + l + 2 * sh) AS social_engagement_score,
       AVG(clicks) AS total_affiliate_clicks,
       AVG(txns) AS total_transactions,
       AVG(revenue) AS total_revenue_generated,
       AVG(CAST(CASE WHEN clicks = 0 THEN 0 ELSE ((2 * txns * 10000 + clicks) // (2 * clicks)) / 10000.0 END AS DECIMAL(5,4))) AS conversion_rate,
       AVG(CAST(CASE WHEN txns = 0 THEN 0 ELSE ((2 * CAST(revenue * 100 AS BIGINT) * 100 + txns * 100) // (2 * txns * 100)) / 100.0 END AS DECIMAL(10,2))) AS avg_transaction_value,
       AVG(advertisers) AS unique_advertisers_clicked,
       AVG(CASE age_range WHEN 'age_18_24' THEN 1 WHEN 'age_25_34' THEN 2 WHEN 'age_35_44' THEN 3 WHEN 'age_45_54' THEN 4 WHEN 'age_55_64' THEN 5 WHEN 'age_65_plus' THEN 6 ELSE 0 END) AS age_score,
       AVG(CASE income_range WHEN 'lt_30k' THEN 1 WHEN 'range_30_50k' THEN 2 WHEN 'range_50_75k' THEN 3 WHEN 'range_75_100k' THEN 4 WHEN 'range_100_150k' THEN 5 WHEN 'gt_150k' THEN 6 ELSE 0 END) AS income_score,
       AVG(CAST(has_children AS INTEGER)) AS has_children
             FROM j),
prev_wide AS (SELECT AVG(total_sessions) AS total_sessions,
       AVG(total_pageviews) AS total_pageviews,
       AVG(active_days) AS active_days,
       AVG(avg_session_duration) AS avg_session_duration,
       AVG(avg_pages_per_session) AS avg_pages_per_session,
       AVG(bounce_rate) AS bounce_rate,
       AVG(mobile_ratio) AS mobile_ratio,
       AVG(desktop_ratio) AS desktop_ratio,
       AVG(pageviews_per_session) AS pageviews_per_session,
       AVG(days_since_last_visit) AS days_since_last_visit,
       AVG(account_age_days) AS account_age_days,
       AVG(ratio_sports) AS ratio_sports,
       AVG(ratio_entertainment) AS ratio_entertainment,
       AVG(ratio_celebrity) AS ratio_celebrity,
       AVG(ratio_shopping) AS ratio_shopping,
       AVG(ratio_opinion) AS ratio_opinion,
       AVG(ratio_world_news) AS ratio_world_news,
       AVG(ratio_business) AS ratio_business,
       AVG(ratio_lifestyle) AS ratio_lifestyle,
       AVG(CAST(has_subscription AS INTEGER)) AS has_subscription,
       AVG(subscription_amount) AS subscription_amount,
       AVG(total_billing_cycles) AS total_billing_cycles,
       AVG(days_until_renewal) AS days_until_renewal,
       AVG(newsletter_count) AS newsletter_count,
       AVG(open_rate) AS open_rate,
       AVG(click_through_rate) AS click_through_rate,
       AVG(email_engagement_score) AS email_engagement_score,
       AVG(CAST(nl_sports_alerts AS INTEGER)) AS nl_sports_alerts,
       AVG(CAST(nl_morning_report AS INTEGER)) AS nl_morning_report,
       AVG(CAST(nl_page_six_daily AS INTEGER)) AS nl_page_six_daily,
       AVG(CAST(nl_celebrity_news AS INTEGER)) AS nl_celebrity_news,
       AVG(CAST(nl_evening_update AS INTEGER)) AS nl_evening_update,
       AVG(CAST(nl_post_opinion AS INTEGER)) AS nl_post_opinion,
       AVG(total_comments) AS total_comments,
       AVG(total_likes_given) AS total_likes_given,
       AVG(total_shares) AS total_shares,
       AVG(social_engagement_score) AS social_engagement_score,
       AVG(total_affiliate_clicks) AS total_affiliate_clicks,
       AVG(total_transactions) AS total_transactions,
       AVG(total_revenue_generated) AS total_revenue_generated,
       AVG(conversion_rate) AS conversion_rate,
       AVG(avg_transaction_value) AS avg_transaction_value,
       AVG(unique_advertisers_clicked) AS unique_advertisers_clicked,
       AVG(age_score) AS age_score,
       AVG(income_score) AS income_score,
       AVG(CAST(has_children AS INTEGER)) AS has_children
              FROM feature_store),
cur AS (UNPIVOT cur_wide ON COLUMNS(*) INTO NAME feature VALUE current_mean),
prev AS (UNPIVOT prev_wide ON COLUMNS(*) INTO NAME feature VALUE previous_mean),
rows AS (
    SELECT prev.feature, CAST(previous_mean AS DOUBLE) AS previous_mean, CAST(current_mean AS DOUBLE) AS current_mean,
           CASE WHEN previous_mean <> 0 THEN ABS(current_mean - previous_mean) / ABS(previous_mean) END
               AS relative_change
    FROM prev JOIN cur ON prev.feature = cur.feature),
flagged AS (SELECT *, COALESCE(relative_change > 0.20, FALSE) OR (previous_mean = 0 AND current_mean <> 0) AS drifted
            FROM rows)
SELECT * FROM flagged
UNION ALL
SELECT 'alert', NULL, CAST(COUNT(*) FILTER (WHERE drifted) AS DOUBLE), NULL, COUNT(*) FILTER (WHERE drifted) > 3
FROM flagged
