-- Attributes of matched, non-excluded rows (best match if a user had several).
SELECT user_id, age_range, income_range, has_children
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                   ORDER BY match_confidence DESC, match_date DESC, demo_id) AS rk
      FROM demographics WHERE user_id IS NOT NULL AND NOT excluded)
WHERE rk = 1
