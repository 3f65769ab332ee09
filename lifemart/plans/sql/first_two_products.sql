WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY effective_on, policy_id) AS rn FROM cur
      WHERE issued_on IS NOT NULL AND effective_on <= {as_of})
SELECT a.owner_id, a.plan_id AS first_plan_id, a.policy_type AS first_type, a.effective_on AS first_on, a.ape AS first_ape,
  b.plan_id AS second_plan_id, b.policy_type AS second_type, b.effective_on AS second_on, b.ape AS second_ape,
  CAST(floor((b.effective_on - a.effective_on) / 365.25) AS INTEGER) AS years_between
FROM p a LEFT JOIN p b ON b.owner_id = a.owner_id AND b.rn = 2 WHERE a.rn = 1
