-- Per persona: users and mean scores (3 decimals, half up).
SELECT persona_label, COUNT(*) AS users,
       CAST((2 * SUM(CAST(subscription_propensity_score * 10000 AS BIGINT)) * 1000
             + COUNT(subscription_propensity_score) * 10000)
            // NULLIF(2 * COUNT(subscription_propensity_score) * 10000, 0) AS DOUBLE) / 1000 AS avg_sub,
       CAST((2 * SUM(CAST(churn_propensity_score * 10000 AS BIGINT)) * 1000 + COUNT(churn_propensity_score) * 10000)
            // NULLIF(2 * COUNT(churn_propensity_score) * 10000, 0) AS DOUBLE) / 1000 AS avg_churn,
       CAST((2 * SUM(CAST(commerce_propensity_score * 10000 AS BIGINT)) * 1000
             + COUNT(commerce_propensity_score) * 10000)
            // NULLIF(2 * COUNT(commerce_propensity_score) * 10000, 0) AS DOUBLE) / 1000 AS avg_commerce
FROM feature_store GROUP BY persona_label
