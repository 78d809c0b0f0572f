-- Email profiles by stored tier: count, mean rates (3 decimals), mean newsletters (whole).
SELECT engagement_tier, COUNT(*) AS users,
       CAST((2 * SUM(CAST(open_rate * 10000 AS BIGINT)) * 1000 + COUNT(open_rate) * 10000)
            // (2 * COUNT(open_rate) * 10000) AS DOUBLE) / 1000 AS avg_open_rate,
       CAST((2 * SUM(CAST(click_through_rate * 10000 AS BIGINT)) * 1000 + COUNT(click_through_rate) * 10000)
            // (2 * COUNT(click_through_rate) * 10000) AS DOUBLE) / 1000 AS avg_click_rate,
       (2 * SUM(newsletter_count) + COUNT(newsletter_count)) // (2 * COUNT(newsletter_count))
           AS avg_newsletters_subscribed
FROM newsletter GROUP BY engagement_tier
