WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE effective_on <= {as_of} AND servicer_id IS NOT NULL),
b AS (SELECT DISTINCT servicer_id FROM p), cv AS (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages),
x AS (SELECT p.servicer_id, p.owner_id, c.expiry_on FROM p JOIN cv c ON c.policy_id = p.policy_id)
SELECT b.servicer_id,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id AND x.expiry_on BETWEEN last_day(CAST({as_of} - INTERVAL 3 MONTH AS DATE)) AND last_day(CAST({as_of} + INTERVAL 3 MONTH AS DATE))) AS maturing_3m,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id AND x.expiry_on BETWEEN last_day(CAST({as_of} - INTERVAL 6 MONTH AS DATE)) AND last_day(CAST({as_of} + INTERVAL 6 MONTH AS DATE))) AS maturing_6m,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id AND x.expiry_on BETWEEN last_day(CAST({as_of} - INTERVAL 12 MONTH AS DATE)) AND last_day(CAST({as_of} + INTERVAL 12 MONTH AS DATE))) AS maturing_12m
FROM b
