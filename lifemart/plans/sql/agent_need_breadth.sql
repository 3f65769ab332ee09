WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), cv AS (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages),
f AS (SELECT c.*, p.writer_id, p.owner_id,
        CASE WHEN p.pay_mode IS NULL OR p.pay_mode = 0 THEN NULL ELSE c.premium * 12 / p.pay_mode END AS ape,
        p.status NOT IN ('A','N','R','X') AS issued
      FROM cv c JOIN cur p ON p.policy_id = c.policy_id WHERE c.effective_on <= {as_of}),
h AS (SELECT 'ltd' AS horizon, * FROM f
      UNION ALL SELECT '3m', * FROM f WHERE effective_on BETWEEN CAST({as_of} - INTERVAL 3 MONTH AS DATE) AND {as_of}
      UNION ALL SELECT '12m', * FROM f WHERE effective_on BETWEEN CAST({as_of} - INTERVAL 12 MONTH AS DATE) AND {as_of}),
o AS (SELECT h.writer_id, h.horizon, h.owner_id, count(DISTINCT pl.need) AS n
      FROM h JOIN plans pl ON pl.plan_id = h.plan_id WHERE h.issued GROUP BY ALL)
SELECT writer_id, horizon, count(*) AS customers, avg(n) AS need_breadth FROM o GROUP BY ALL
