-- Subscriber count of each of the ten newsletters.
SELECT COUNT(*) FILTER (WHERE nl_sports_alerts) AS sports_alerts,
       COUNT(*) FILTER (WHERE nl_morning_report) AS morning_report,
       COUNT(*) FILTER (WHERE nl_page_six_daily) AS page_six,
       COUNT(*) FILTER (WHERE nl_celebrity_news) AS celebrity_news,
       COUNT(*) FILTER (WHERE nl_evening_update) AS evening_update,
       COUNT(*) FILTER (WHERE nl_post_opinion) AS post_opinion,
       COUNT(*) FILTER (WHERE nl_breaking_news) AS breaking_news,
       COUNT(*) FILTER (WHERE nl_real_estate) AS real_estate,
       COUNT(*) FILTER (WHERE nl_tech_news) AS tech_news,
       COUNT(*) FILTER (WHERE nl_lifestyle_weekly) AS lifestyle_weekly
FROM newsletter
