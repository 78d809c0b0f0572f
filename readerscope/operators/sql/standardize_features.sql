-- Z-scored model vectors (population deviation; a constant position becomes 0).
WITH x AS (
SELECT user_id,
       LN(1 + CAST(total_sessions AS DOUBLE)) AS f0,
       LN(1 + CAST(total_pageviews AS DOUBLE)) AS f1,
       CAST(active_days AS DOUBLE) AS f2,
       CAST(avg_session_duration AS DOUBLE) AS f3,
       CAST(avg_pages_per_session AS DOUBLE) AS f4,
       CAST(bounce_rate AS DOUBLE) AS f5,
       CAST(mobile_ratio AS DOUBLE) AS f6,
       CAST(desktop_ratio AS DOUBLE) AS f7,
       CAST(pageviews_per_session AS DOUBLE) AS f8,
       CAST(days_since_last_visit AS DOUBLE) AS f9,
       CAST(account_age_days AS DOUBLE) AS f10,
       CAST(ratio_sports AS DOUBLE) AS f11,
       CAST(ratio_entertainment AS DOUBLE) AS f12,
       CAST(ratio_celebrity AS DOUBLE) AS f13,
       CAST(ratio_shopping AS DOUBLE) AS f14,
       CAST(ratio_opinion AS DOUBLE) AS f15,
       CAST(ratio_world_news AS DOUBLE) AS f16,
       CAST(ratio_business AS DOUBLE) AS f17,
       CAST(ratio_lifestyle AS DOUBLE) AS f18,
       CAST(CAST(has_subscription AS INTEGER) AS DOUBLE) AS f19,
       CAST(subscription_amount AS DOUBLE) AS f20,
       CAST(total_billing_cycles AS DOUBLE) AS f21,
       CAST(days_until_renewal AS DOUBLE) AS f22,
       CAST(newsletter_count AS DOUBLE) AS f23,
       CAST(open_rate AS DOUBLE) AS f24,
       CAST(click_through_rate AS DOUBLE) AS f25,
       CAST(email_engagement_score AS DOUBLE) AS f26,
       CAST(CAST(nl_sports_alerts AS INTEGER) AS DOUBLE) AS f27,
       CAST(CAST(nl_morning_report AS INTEGER) AS DOUBLE) AS f28,
       CAST(CAST(nl_page_six_daily AS INTEGER) AS DOUBLE) AS f29,
       CAST(CAST(nl_celebrity_news AS INTEGER) AS DOUBLE) AS f30,
       CAST(CAST(nl_evening_update AS INTEGER) AS DOUBLE) AS f31,
       CAST(CAST(nl_post_opinion AS INTEGER) AS DOUBLE) AS f32,
       LN(1 + CAST(total_comments AS DOUBLE)) AS f33,
       CAST(total_likes_given AS DOUBLE) AS f34,
       CAST(total_shares AS DOUBLE) AS f35,
       CAST(social_engagement_score AS DOUBLE) AS f36,
       LN(1 + CAST(total_affiliate_clicks AS DOUBLE)) AS f37,
       CAST(total_transactions AS DOUBLE) AS f38,
       CAST(total_revenue_generated AS DOUBLE) AS f39,
       CAST(conversion_rate AS DOUBLE) AS f40,
       CAST(avg_transaction_value AS DOUBLE) AS f41,
       CAST(unique_advertisers_clicked AS DOUBLE) AS f42,
       CAST(age_score AS DOUBLE) AS f43,
       CAST(income_score AS DOUBLE) AS f44,
       CAST(CAST(has_children AS INTEGER) AS DOUBLE) AS f45
FROM feature_store WHERE total_sessions >= 5)
SELECT user_id,
       [CASE WHEN COALESCE(STDDEV_POP(f0) OVER (), 0) = 0 THEN 0.0 ELSE (f0 - AVG(f0) OVER ()) / STDDEV_POP(f0) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f1) OVER (), 0) = 0 THEN 0.0 ELSE (f1 - AVG(f1) OVER ()) / STDDEV_POP(f1) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f2) OVER (), 0) = 0 THEN 0.0 ELSE (f2 - AVG(f2) OVER ()) / STDDEV_POP(f2) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f3) OVER (), 0) = 0 THEN 0.0 ELSE (f3 - AVG(f3) OVER ()) / STDDEV_POP(f3) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f4) OVER (), 0) = 0 THEN 0.0 ELSE (f4 - AVG(f4) OVER ()) / STDDEV_POP(f4) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f5) OVER (), 0) = 0 THEN 0.0 ELSE (f5 - AVG(f5) OVER ()) / STDDEV_POP(f5) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f6) OVER (), 0) = 0 THEN 0.0 ELSE (f6 - AVG(f6) OVER ()) / STDDEV_POP(f6) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f7) OVER (), 0) = 0 THEN 0.0 ELSE (f7 - AVG(f7) OVER ()) / STDDEV_POP(f7) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f8) OVER (), 0) = 0 THEN 0.0 ELSE (f8 - AVG(f8) OVER ()) / STDDEV_POP(f8) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f9) OVER (), 0) = 0 THEN 0.0 ELSE (f9 - AVG(f9) OVER ()) / STDDEV_POP(f9) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f10) OVER (), 0) = 0 THEN 0.0 ELSE (f10 - AVG(f10) OVER ()) / STDDEV_POP(f10) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f11) OVER (), 0) = 0 THEN 0.0 ELSE (f11 - AVG(f11) OVER ()) / STDDEV_POP(f11) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f12) OVER (), 0) = 0 THEN 0.0 ELSE (f12 - AVG(f12) OVER ()) / STDDEV_POP(f12) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f13) OVER (), 0) = 0 THEN 0.0 ELSE (f13 - AVG(f13) OVER ()) / STDDEV_POP(f13) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f14) OVER (), 0) = 0 THEN 0.0 ELSE (f14 - AVG(f14) OVER ()) / STDDEV_POP(f14) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f15) OVER (), 0) = 0 THEN 0.0 ELSE (f15 - AVG(f15) OVER ()) / STDDEV_POP(f15) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f16) OVER (), 0) = 0 THEN 0.0 ELSE (f16 - AVG(f16) OVER ()) / STDDEV_POP(f16) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f17) OVER (), 0) = 0 THEN 0.0 ELSE (f17 - AVG(f17) OVER ()) / STDDEV_POP(f17) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f18) OVER (), 0) = 0 THEN 0.0 ELSE (f18 - AVG(f18) OVER ()) / STDDEV_POP(f18) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f19) OVER (), 0) = 0 THEN 0.0 ELSE (f19 - AVG(f19) OVER ()) / STDDEV_POP(f19) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f20) OVER (), 0) = 0 THEN 0.0 ELSE (f20 - AVG(f20) OVER ()) / STDDEV_POP(f20) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f21) OVER (), 0) = 0 THEN 0.0 ELSE (f21 - AVG(f21) OVER ()) / STDDEV_POP(f21) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f22) OVER (), 0) = 0 THEN 0.0 ELSE (f22 - AVG(f22) OVER ()) / STDDEV_POP(f22) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f23) OVER (), 0) = 0 THEN 0.0 ELSE (f23 - AVG(f23) OVER ()) / STDDEV_POP(f23) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f24) OVER (), 0) = 0 THEN 0.0 ELSE (f24 - AVG(f24) OVER ()) / STDDEV_POP(f24) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f25) OVER (), 0) = 0 THEN 0.0 ELSE (f25 - AVG(f25) OVER ()) / STDDEV_POP(f25) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f26) OVER (), 0) = 0 THEN 0.0 ELSE (f26 - AVG(f26) OVER ()) / STDDEV_POP(f26) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f27) OVER (), 0) = 0 THEN 0.0 ELSE (f27 - AVG(f27) OVER ()) / STDDEV_POP(f27) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f28) OVER (), 0) = 0 THEN 0.0 ELSE (f28 - AVG(f28) OVER ()) / STDDEV_POP(f28) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f29) OVER (), 0) = 0 THEN 0.0 ELSE (f29 - AVG(f29) OVER ()) / STDDEV_POP(f29) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f30) OVER (), 0) = 0 THEN 0.0 ELSE (f30 - AVG(f30) OVER ()) / STDDEV_POP(f30) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f31) OVER (), 0) = 0 THEN 0.0 ELSE (f31 - AVG(f31) OVER ()) / STDDEV_POP(f31) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f32) OVER (), 0) = 0 THEN 0.0 ELSE (f32 - AVG(f32) OVER ()) / STDDEV_POP(f32) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f33) OVER (), 0) = 0 THEN 0.0 ELSE (f33 - AVG(f33) OVER ()) / STDDEV_POP(f33) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f34) OVER (), 0) = 0 THEN 0.0 ELSE (f34 - AVG(f34) OVER ()) / STDDEV_POP(f34) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f35) OVER (), 0) = 0 THEN 0.0 ELSE (f35 - AVG(f35) OVER ()) / STDDEV_POP(f35) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f36) OVER (), 0) = 0 THEN 0.0 ELSE (f36 - AVG(f36) OVER ()) / STDDEV_POP(f36) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f37) OVER (), 0) = 0 THEN 0.0 ELSE (f37 - AVG(f37) OVER ()) / STDDEV_POP(f37) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f38) OVER (), 0) = 0 THEN 0.0 ELSE (f38 - AVG(f38) OVER ()) / STDDEV_POP(f38) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f39) OVER (), 0) = 0 THEN 0.0 ELSE (f39 - AVG(f39) OVER ()) / STDDEV_POP(f39) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f40) OVER (), 0) = 0 THEN 0.0 ELSE (f40 - AVG(f40) OVER ()) / STDDEV_POP(f40) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f41) OVER (), 0) = 0 THEN 0.0 ELSE (f41 - AVG(f41) OVER ()) / STDDEV_POP(f41) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f42) OVER (), 0) = 0 THEN 0.0 ELSE (f42 - AVG(f42) OVER ()) / STDDEV_POP(f42) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f43) OVER (), 0) = 0 THEN 0.0 ELSE (f43 - AVG(f43) OVER ()) / STDDEV_POP(f43) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f44) OVER (), 0) = 0 THEN 0.0 ELSE (f44 - AVG(f44) OVER ()) / STDDEV_POP(f44) OVER () END,
        CASE WHEN COALESCE(STDDEV_POP(f45) OVER (), 0) = 0 THEN 0.0 ELSE (f45 - AVG(f45) OVER ()) / STDDEV_POP(f45) OVER () END] AS scaled
FROM x
