-- Comments, likes and shares per user; repeated engagement ids once.
SELECT user_id,
       COUNT(*) FILTER (WHERE event_type = 'comment') AS total_comments,
       COUNT(*) FILTER (WHERE event_type = 'like') AS total_likes_given,
       COUNT(*) FILTER (WHERE event_type = 'share') AS total_shares
FROM (SELECT DISTINCT ON (engagement_id) * FROM social_events WHERE user_id IS NOT NULL)
GROUP BY user_id
