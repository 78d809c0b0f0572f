-- The ten loyalists with the most sessions, ties by smaller user id.
SELECT user_id, total_sessions, open_rate, total_billing_cycles, subscription_propensity_score, persona_label
FROM feature_store WHERE persona_label = 'loyalist'
ORDER BY total_sessions DESC, user_id LIMIT 10
