-- Per persona: mean shares, comments, conversion and bounce.
SELECT persona_label,
  CAST((2 * SUM(CAST(ratio_sports * 10000 AS BIGINT)) * 1000 + COUNT(*) * 10000) // (2 * COUNT(*) * 10000) AS DOUBLE) / 1000 AS avg_ratio_sports,
  CAST((2 * SUM(CAST(ratio_celebrity * 10000 AS BIGINT)) * 1000 + COUNT(*) * 10000) // (2 * COUNT(*) * 10000) AS DOUBLE) / 1000 AS avg_ratio_celebrity,
  CAST((2 * SUM(total_comments) * 10 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS avg_comments,
  CAST((2 * SUM(CAST(conversion_rate * 10000 AS BIGINT)) * 1000 + COUNT(*) * 10000) // (2 * COUNT(*) * 10000) AS DOUBLE) / 1000 AS avg_conversion,
  CAST((2 * SUM(CAST(bounce_rate * 10000 AS BIGINT)) * 1000 + COUNT(*) * 10000) // (2 * COUNT(*) * 10000) AS DOUBLE) / 1000 AS avg_bounce
FROM feature_store GROUP BY persona_label
