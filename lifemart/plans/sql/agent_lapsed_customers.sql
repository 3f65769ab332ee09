WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE effective_on <= {as_of} AND servicer_id IS NOT NULL),
b AS (SELECT DISTINCT servicer_id FROM p),
lp AS (SELECT * FROM p WHERE policy_id IN (SELECT policy_id FROM coverages WHERE status IN ('B', 'E'))
       AND ended_on IS NOT NULL AND ended_on <= {as_of})
SELECT b.servicer_id,
  (SELECT count(DISTINCT owner_id) FROM lp WHERE lp.servicer_id = b.servicer_id AND lp.ended_on >= last_day(CAST({as_of} - INTERVAL 3 MONTH AS DATE))) AS lapsed_3m,
  (SELECT count(DISTINCT owner_id) FROM lp WHERE lp.servicer_id = b.servicer_id AND lp.ended_on >= last_day(CAST({as_of} - INTERVAL 12 MONTH AS DATE))) AS lapsed_12m,
  (SELECT count(DISTINCT owner_id) FROM lp WHERE lp.servicer_id = b.servicer_id) AS lapsed_ever
FROM b
