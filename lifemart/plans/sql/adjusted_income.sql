WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), inc0 AS (SELECT h.client_id, h.monthly_income,
           CAST(h.monthly_income AS DOUBLE) / 23.145 * (1 + 0.0298 * coalesce(({as_of} - f.first_on) / 365.25, 0)) AS adj
         FROM policy_holders h LEFT JOIN (SELECT owner_id, min(effective_on) AS first_on FROM cur GROUP BY owner_id) f
           ON f.owner_id = h.client_id),
inc AS (SELECT client_id, CASE WHEN monthly_income IS NULL THEN NULL WHEN adj < 0 THEN 864.0 WHEN adj > 20000 THEN 20000.0 ELSE adj END AS income_capped FROM inc0)
SELECT client_id, income_capped, CASE WHEN income_capped IS NOT NULL THEN greatest(income_capped, 43.0) END AS income_floored FROM inc
