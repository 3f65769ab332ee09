WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE issued_on IS NOT NULL AND effective_on <= {as_of} AND servicer_id IS NOT NULL),
f AS (SELECT p.*, min(effective_on) OVER (PARTITION BY owner_id) AS first_on FROM p)
SELECT servicer_id,
  count(*) FILTER (WHERE effective_on > first_on + 10) AS upsell_ltd,
  count(*) FILTER (WHERE effective_on > first_on + 10 AND effective_on >= CAST({as_of} - INTERVAL 3 MONTH AS DATE)) AS upsell_3m,
  count(*) FILTER (WHERE effective_on > first_on + 10 AND effective_on >= CAST({as_of} - INTERVAL 12 MONTH AS DATE)) AS upsell_12m
FROM f GROUP BY servicer_id
