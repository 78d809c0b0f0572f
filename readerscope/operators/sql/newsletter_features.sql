-- Each user's current profile (latest updated_at, then larger record_id), passed through.
SELECT user_id, newsletter_count, open_rate, click_through_rate, email_engagement_score,
       nl_sports_alerts, nl_morning_report, nl_page_six_daily, nl_celebrity_news, nl_evening_update,
       nl_post_opinion, nl_breaking_news, nl_real_estate, nl_tech_news, nl_lifestyle_weekly
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, record_id DESC) AS rk
      FROM newsletter WHERE user_id IS NOT NULL)
WHERE rk = 1
