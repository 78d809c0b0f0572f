-- Affiliate clicks by product category.
SELECT product_category, COUNT(*) AS clicks, COUNT(DISTINCT user_id) AS unique_users,
       CASE WHEN COUNT(transaction_amount) = 0 THEN NULL
            ELSE CAST((2 * SUM(CAST(transaction_amount * 100 AS BIGINT)) * 100 + COUNT(transaction_amount) * 100)
                      // (2 * COUNT(transaction_amount) * 100) AS DOUBLE) / 100 END AS avg_revenue,
       COUNT(*) FILTER (WHERE converted) AS conversions,
       CAST((2000 * COUNT(*) FILTER (WHERE converted) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
           AS conversion_rate_pct
FROM affiliate_clicks GROUP BY product_category
