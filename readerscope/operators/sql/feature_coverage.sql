-- Percent of users with a signal from each source block.
SELECT CAST((2000 * COUNT(*) FILTER (WHERE total_sessions > 0) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS web_pct,
       CAST((2000 * COUNT(*) FILTER (WHERE has_subscription) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
           AS subscription_pct,
       CAST((2000 * COUNT(*) FILTER (WHERE open_rate > 0) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS email_pct,
       CAST((2000 * COUNT(*) FILTER (WHERE total_comments > 0) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
           AS social_pct,
       CAST((2000 * COUNT(*) FILTER (WHERE total_affiliate_clicks > 0) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
           AS commerce_pct,
       CAST((2000 * COUNT(*) FILTER (WHERE age_score > 0) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
           AS demographic_pct
FROM feature_store
