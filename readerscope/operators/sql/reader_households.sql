-- Accounts connected by shared browsers or equal email addresses, found by following all links.
WITH RECURSIVE seen AS (
  SELECT DISTINCT s.user_pseudo_id AS browser, s.user_id
  FROM (SELECT user_pseudo_id, user_id FROM web_events UNION SELECT user_pseudo_id, user_id FROM identity_bridge) s
  JOIN users USING (user_id) WHERE s.user_pseudo_id IS NOT NULL
), keys AS (
  SELECT 'b' || browser AS k, user_id FROM seen
  UNION SELECT 'e' || lower(trim(email)), user_id FROM users WHERE trim(email) <> ''
), links AS (
  SELECT DISTINCT a.user_id AS x, b.user_id AS y FROM keys a JOIN keys b USING (k)
), reach AS (
  SELECT user_id AS x, user_id AS y FROM users
  UNION SELECT reach.x, links.y FROM reach JOIN links ON reach.y = links.x
), home AS (
  SELECT x AS user_id, min(y) AS household_id, count(*) AS accounts FROM reach GROUP BY x
)
SELECT user_id, household_id, accounts, coalesce(browsers, 0) AS browsers
FROM home LEFT JOIN (
  SELECT household_id, count(DISTINCT browser) AS browsers FROM seen JOIN home USING (user_id) GROUP BY household_id
) USING (household_id)
