SELECT 'policies' AS table_name, 'owner_id' AS column_name, count(*) FILTER (owner_id IS NULL) AS missing_rows,
  count(*) FILTER (owner_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT owner_id) FILTER (owner_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policies)
UNION ALL
SELECT 'policies' AS table_name, 'insured_id' AS column_name, count(*) FILTER (insured_id IS NULL) AS missing_rows,
  count(*) FILTER (insured_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT insured_id) FILTER (insured_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policies)
UNION ALL
SELECT 'coverages' AS table_name, 'insured_id' AS column_name, count(*) FILTER (insured_id IS NULL) AS missing_rows,
  count(*) FILTER (insured_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT insured_id) FILTER (insured_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM coverages)
UNION ALL
SELECT 'commission_entries' AS table_name, 'insured_id' AS column_name, count(*) FILTER (insured_id IS NULL) AS missing_rows,
  count(*) FILTER (insured_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT insured_id) FILTER (insured_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM commission_entries)
UNION ALL
SELECT 'policy_roles' AS table_name, 'client_id' AS column_name, count(*) FILTER (client_id IS NULL) AS missing_rows,
  count(*) FILTER (client_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT client_id) FILTER (client_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policy_roles)
UNION ALL
SELECT 'claims' AS table_name, 'client_id' AS column_name, count(*) FILTER (client_id IS NULL) AS missing_rows,
  count(*) FILTER (client_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT client_id) FILTER (client_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM claims)
UNION ALL
SELECT 'premium_payments' AS table_name, 'client_id' AS column_name, count(*) FILTER (client_id IS NULL) AS missing_rows,
  count(*) FILTER (client_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT client_id) FILTER (client_id NOT IN (SELECT client_id FROM policy_holders WHERE client_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM premium_payments)
UNION ALL
SELECT 'agents' AS table_name, 'manager_id' AS column_name, count(*) FILTER (manager_id IS NULL) AS missing_rows,
  count(*) FILTER (manager_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT manager_id) FILTER (manager_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM agents)
UNION ALL
SELECT 'policies' AS table_name, 'writer_id' AS column_name, count(*) FILTER (writer_id IS NULL) AS missing_rows,
  count(*) FILTER (writer_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT writer_id) FILTER (writer_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policies)
UNION ALL
SELECT 'policies' AS table_name, 'co_writer_id' AS column_name, count(*) FILTER (co_writer_id IS NULL) AS missing_rows,
  count(*) FILTER (co_writer_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT co_writer_id) FILTER (co_writer_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policies)
UNION ALL
SELECT 'policies' AS table_name, 'servicer_id' AS column_name, count(*) FILTER (servicer_id IS NULL) AS missing_rows,
  count(*) FILTER (servicer_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT servicer_id) FILTER (servicer_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policies)
UNION ALL
SELECT 'commission_entries' AS table_name, 'agent_id' AS column_name, count(*) FILTER (agent_id IS NULL) AS missing_rows,
  count(*) FILTER (agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT agent_id) FILTER (agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM commission_entries)
UNION ALL
SELECT 'margin_history' AS table_name, 'plan_id' AS column_name, count(*) FILTER (plan_id IS NULL) AS missing_rows,
  count(*) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT plan_id) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM margin_history)
UNION ALL
SELECT 'policies' AS table_name, 'plan_id' AS column_name, count(*) FILTER (plan_id IS NULL) AS missing_rows,
  count(*) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT plan_id) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policies)
UNION ALL
SELECT 'coverages' AS table_name, 'plan_id' AS column_name, count(*) FILTER (plan_id IS NULL) AS missing_rows,
  count(*) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT plan_id) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM coverages)
UNION ALL
SELECT 'commission_entries' AS table_name, 'plan_id' AS column_name, count(*) FILTER (plan_id IS NULL) AS missing_rows,
  count(*) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT plan_id) FILTER (plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM commission_entries)
UNION ALL
SELECT 'coverages' AS table_name, 'policy_id' AS column_name, count(*) FILTER (policy_id IS NULL) AS missing_rows,
  count(*) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT policy_id) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM coverages)
UNION ALL
SELECT 'policy_roles' AS table_name, 'policy_id' AS column_name, count(*) FILTER (policy_id IS NULL) AS missing_rows,
  count(*) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT policy_id) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM policy_roles)
UNION ALL
SELECT 'claims' AS table_name, 'policy_id' AS column_name, count(*) FILTER (policy_id IS NULL) AS missing_rows,
  count(*) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT policy_id) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM claims)
UNION ALL
SELECT 'premium_payments' AS table_name, 'policy_id' AS column_name, count(*) FILTER (policy_id IS NULL) AS missing_rows,
  count(*) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT policy_id) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM premium_payments)
UNION ALL
SELECT 'commission_entries' AS table_name, 'policy_id' AS column_name, count(*) FILTER (policy_id IS NULL) AS missing_rows,
  count(*) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_rows,
  count(DISTINCT policy_id) FILTER (policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS broken_values FROM (SELECT DISTINCT * FROM commission_entries)
UNION ALL
SELECT 'commission_entries', 'policy_id,coverage_no', count(*) FILTER (policy_id IS NULL OR coverage_no IS NULL),
  count(*) FILTER (policy_id || ',' || coverage_no NOT IN (SELECT policy_id || ',' || coverage_no FROM coverages WHERE policy_id IS NOT NULL AND coverage_no IS NOT NULL)),
  count(DISTINCT policy_id || ',' || coverage_no) FILTER (policy_id || ',' || coverage_no NOT IN (SELECT policy_id || ',' || coverage_no FROM coverages WHERE policy_id IS NOT NULL AND coverage_no IS NOT NULL)) FROM (SELECT DISTINCT * FROM commission_entries)
