-- Clicks, conversions, revenue and distinct advertisers per user; repeated click ids once.
SELECT user_id, COUNT(*) AS total_affiliate_clicks,
       COUNT(*) FILTER (WHERE converted) AS total_transactions,
       CAST(COALESCE(SUM(transaction_amount), 0) AS DECIMAL(12,2)) AS total_revenue_generated,
       COUNT(DISTINCT advertiser_id) AS unique_advertisers_clicked
FROM (SELECT DISTINCT ON (click_id) * FROM affiliate_clicks WHERE user_id IS NOT NULL)
GROUP BY user_id
