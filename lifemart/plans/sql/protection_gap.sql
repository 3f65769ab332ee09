WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), inc0 AS (SELECT h.client_id, h.monthly_income,
           CAST(h.monthly_income AS DOUBLE) / 23.145 * (1 + 0.0298 * coalesce(({as_of} - f.first_on) / 365.25, 0)) AS adj
         FROM policy_holders h LEFT JOIN (SELECT owner_id, min(effective_on) AS first_on FROM cur GROUP BY owner_id) f
           ON f.owner_id = h.client_id),
inc AS (SELECT client_id, CASE WHEN monthly_income IS NULL THEN NULL WHEN adj < 0 THEN 864.0 WHEN adj > 20000 THEN 20000.0 ELSE adj END AS income_capped FROM inc0),
r AS (SELECT DISTINCT policy_id, role, client_id FROM policy_roles WHERE status = 'A'),
ow AS (SELECT DISTINCT policy_id, client_id AS owner_id FROM r WHERE role = 'O'),
dep AS (SELECT ow.owner_id, count(DISTINCT i.client_id) AS n FROM ow LEFT JOIN r i ON i.policy_id = ow.policy_id
        AND i.role IN ('I', 'T') AND i.client_id <> ow.owner_id GROUP BY ow.owner_id),
o AS (SELECT owner_id, CAST(sum(face_amount) AS DOUBLE) AS face, CAST(sum(ape) AS DOUBLE) / 23.145 AS ape
      FROM cur WHERE status IN ('1','2','3','5','7') AND effective_on <= {as_of} GROUP BY owner_id)
SELECT o.owner_id,
  CASE WHEN i.income_capped > 0 AND dep.n > 0 THEN 120 * i.income_capped - coalesce(o.face, 0) END AS gap,
  CASE WHEN i.income_capped > 0 THEN 12 * i.income_capped - coalesce(o.ape, 0) END AS wallet
FROM o LEFT JOIN inc i ON i.client_id = o.owner_id LEFT JOIN dep ON dep.owner_id = o.owner_id
