SELECT 'policy_holders' AS table_name, count(*) AS rows, count(DISTINCT client_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_holders)) AS repeated_rows, count(*) FILTER (WHERE client_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM policy_holders
UNION ALL SELECT 'agents' AS table_name, count(*) AS rows, count(DISTINCT agent_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agents)) AS repeated_rows, count(*) FILTER (WHERE agent_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM agents
UNION ALL SELECT 'plans' AS table_name, count(*) AS rows, count(DISTINCT plan_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) AS repeated_rows, count(*) FILTER (WHERE plan_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM plans
UNION ALL SELECT 'margin_history' AS table_name, count(*) AS rows, count(DISTINCT plan_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM margin_history)) AS repeated_rows, count(*) FILTER (WHERE plan_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM margin_history
UNION ALL SELECT 'policies' AS table_name, count(*) AS rows, count(DISTINCT policy_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policies)) AS repeated_rows, count(*) FILTER (WHERE policy_id IS NULL) AS null_first, CAST(sum(ape) AS DECIMAL(38,2)) AS money FROM policies
UNION ALL SELECT 'coverages' AS table_name, count(*) AS rows, count(DISTINCT policy_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coverages)) AS repeated_rows, count(*) FILTER (WHERE policy_id IS NULL) AS null_first, CAST(sum(premium) AS DECIMAL(38,2)) AS money FROM coverages
UNION ALL SELECT 'policy_roles' AS table_name, count(*) AS rows, count(DISTINCT policy_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_roles)) AS repeated_rows, count(*) FILTER (WHERE policy_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM policy_roles
UNION ALL SELECT 'claims' AS table_name, count(*) AS rows, count(DISTINCT claim_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS repeated_rows, count(*) FILTER (WHERE claim_id IS NULL) AS null_first, CAST(sum(claimed_amount) AS DECIMAL(38,2)) AS money FROM claims
UNION ALL SELECT 'premium_payments' AS table_name, count(*) AS rows, count(DISTINCT payment_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM premium_payments)) AS repeated_rows, count(*) FILTER (WHERE payment_id IS NULL) AS null_first, CAST(sum(amount) AS DECIMAL(38,2)) AS money FROM premium_payments
UNION ALL SELECT 'web_hits' AS table_name, count(*) AS rows, count(DISTINCT hit_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_hits)) AS repeated_rows, count(*) FILTER (WHERE hit_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM web_hits
UNION ALL SELECT 'commission_entries' AS table_name, count(*) AS rows, count(DISTINCT entry_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM commission_entries)) AS repeated_rows, count(*) FILTER (WHERE entry_id IS NULL) AS null_first, CAST(sum(amount) AS DECIMAL(38,2)) AS money FROM commission_entries
UNION ALL SELECT 'model_scores' AS table_name, count(*) AS rows, count(DISTINCT entity_id) AS distinct_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_scores)) AS repeated_rows, count(*) FILTER (WHERE entity_id IS NULL) AS null_first, CAST(NULL AS DECIMAL(38,2)) AS money FROM model_scores
