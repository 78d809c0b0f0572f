-- One-row profile of the user table.
SELECT COUNT(*) AS total_users, COUNT(DISTINCT email) AS unique_emails,
       CASE WHEN SUM(account_age_days) >= 0
            THEN (2 * SUM(account_age_days) + COUNT(account_age_days)) // (2 * COUNT(account_age_days))
            ELSE -((2 * -SUM(account_age_days) + COUNT(account_age_days)) // (2 * COUNT(account_age_days))) END
           AS avg_account_age_days,
       MIN(CAST(created_at AS DATE)) AS earliest_signup, MAX(CAST(created_at AS DATE)) AS latest_signup,
       COUNT(*) FILTER (WHERE is_registered) AS registered_users
FROM users
