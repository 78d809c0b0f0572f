-- Distinct clicks that pass every declared constraint.
SELECT DISTINCT c.*
FROM affiliate_clicks c
WHERE c.click_id IS NOT NULL AND c.user_id IS NOT NULL AND c.advertiser_id IS NOT NULL
  AND c.click_timestamp IS NOT NULL AND c.converted IS NOT NULL AND c.created_at IS NOT NULL
  AND (c.product_category IS NULL OR c.product_category IN ('electronics', 'fashion', 'home', 'beauty',
       'sports_gear', 'books', 'travel'))
  AND COALESCE(LENGTH(c.advertiser_id), 0) <= 100 AND COALESCE(LENGTH(c.transaction_id), 0) <= 100
  AND c.user_id IN (SELECT user_id FROM users)
