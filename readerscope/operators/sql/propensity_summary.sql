-- Min, mean and max of the three propensity scores (3 decimals, half up).
SELECT CAST(ROUND(MIN(subscription_propensity_score), 3) AS DOUBLE) AS sub_min,
       CAST((2 * SUM(CAST(subscription_propensity_score * 10000 AS BIGINT)) * 1000
             + COUNT(subscription_propensity_score) * 10000)
            // NULLIF(2 * COUNT(subscription_propensity_score) * 10000, 0) AS DOUBLE) / 1000 AS sub_avg,
       CAST(ROUND(MAX(subscription_propensity_score), 3) AS DOUBLE) AS sub_max,
       CAST(ROUND(MIN(churn_propensity_score), 3) AS DOUBLE) AS churn_min,
       CAST((2 * SUM(CAST(churn_propensity_score * 10000 AS BIGINT)) * 1000 + COUNT(churn_propensity_score) * 10000)
            // NULLIF(2 * COUNT(churn_propensity_score) * 10000, 0) AS DOUBLE) / 1000 AS churn_avg,
       CAST(ROUND(MAX(churn_propensity_score), 3) AS DOUBLE) AS churn_max,
       CAST(ROUND(MIN(commerce_propensity_score), 3) AS DOUBLE) AS commerce_min,
       CAST((2 * SUM(CAST(commerce_propensity_score * 10000 AS BIGINT)) * 1000
             + COUNT(commerce_propensity_score) * 10000)
            // NULLIF(2 * COUNT(commerce_propensity_score) * 10000, 0) AS DOUBLE) / 1000 AS commerce_avg,
       CAST(ROUND(MAX(commerce_propensity_score), 3) AS DOUBLE) AS commerce_max
FROM feature_store
