-- Mean of each affinity ratio, 3 decimals half up.
SELECT
  CAST((2 * SUM(CAST(ratio_sports * 10000 AS BIGINT)) * 1000 + COUNT(ratio_sports) * 10000) // (2 * COUNT(ratio_sports) * 10000) AS DOUBLE) / 1000 AS avg_sports,
  CAST((2 * SUM(CAST(ratio_entertainment * 10000 AS BIGINT)) * 1000 + COUNT(ratio_entertainment) * 10000) // (2 * COUNT(ratio_entertainment) * 10000) AS DOUBLE) / 1000 AS avg_entertainment,
  CAST((2 * SUM(CAST(ratio_celebrity * 10000 AS BIGINT)) * 1000 + COUNT(ratio_celebrity) * 10000) // (2 * COUNT(ratio_celebrity) * 10000) AS DOUBLE) / 1000 AS avg_celebrity,
  CAST((2 * SUM(CAST(ratio_shopping * 10000 AS BIGINT)) * 1000 + COUNT(ratio_shopping) * 10000) // (2 * COUNT(ratio_shopping) * 10000) AS DOUBLE) / 1000 AS avg_shopping,
  CAST((2 * SUM(CAST(ratio_opinion * 10000 AS BIGINT)) * 1000 + COUNT(ratio_opinion) * 10000) // (2 * COUNT(ratio_opinion) * 10000) AS DOUBLE) / 1000 AS avg_opinion,
  CAST((2 * SUM(CAST(ratio_world_news * 10000 AS BIGINT)) * 1000 + COUNT(ratio_world_news) * 10000) // (2 * COUNT(ratio_world_news) * 10000) AS DOUBLE) / 1000 AS avg_world_news,
  CAST((2 * SUM(CAST(ratio_business * 10000 AS BIGINT)) * 1000 + COUNT(ratio_business) * 10000) // (2 * COUNT(ratio_business) * 10000) AS DOUBLE) / 1000 AS avg_business,
  CAST((2 * SUM(CAST(ratio_lifestyle * 10000 AS BIGINT)) * 1000 + COUNT(ratio_lifestyle) * 10000) // (2 * COUNT(ratio_lifestyle) * 10000) AS DOUBLE) / 1000 AS avg_lifestyle
FROM feature_store
