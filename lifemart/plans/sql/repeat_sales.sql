WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), rp AS (SELECT policy_id, owner_id, CASE WHEN rn = 1 THEN 1 ELSE 0 END AS is_first, CASE WHEN rn = 1 THEN 0 ELSE 1 END AS is_repeat
       FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY effective_on, policy_id) AS rn FROM cur
             WHERE status NOT IN ('A', 'N', 'R') AND issued_on IS NOT NULL))
SELECT * FROM rp
