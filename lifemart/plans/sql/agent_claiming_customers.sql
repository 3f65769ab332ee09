WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE effective_on <= {as_of} AND servicer_id IS NOT NULL),
b AS (SELECT DISTINCT servicer_id FROM p),
bo AS (SELECT DISTINCT servicer_id, owner_id FROM p),
c AS (SELECT * FROM claims WHERE status = 'A' AND received_on IS NOT NULL AND received_on < {as_of}),
x AS (SELECT bo.servicer_id, bo.owner_id, c.received_on FROM bo JOIN c ON c.client_id = bo.owner_id)
SELECT b.servicer_id,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id AND received_on >= last_day(CAST({as_of} - INTERVAL 3 MONTH AS DATE))) AS claiming_3m,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id AND received_on >= last_day(CAST({as_of} - INTERVAL 6 MONTH AS DATE))) AS claiming_6m,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id AND received_on >= last_day(CAST({as_of} - INTERVAL 12 MONTH AS DATE))) AS claiming_12m,
  (SELECT count(DISTINCT owner_id) FROM x WHERE x.servicer_id = b.servicer_id) AS claiming_ever
FROM b
