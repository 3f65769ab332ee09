WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
f AS (SELECT c.*, p.writer_id FROM (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages) c JOIN cur p ON p.policy_id = c.policy_id WHERE c.effective_on <= {as_of}),
k AS (SELECT policy_id, insured_id, plan_id, version, writer_id, min(coverage_no) AS coverage_no FROM f GROUP BY ALL),
e AS (SELECT policy_id, insured_id, plan_id, version, agent_id, sum(CASE side WHEN 'D' THEN amount ELSE -amount END) AS fyc
      FROM (SELECT DISTINCT ON (entry_id) * FROM commission_entries) WHERE account = 'first_year' AND entry_code = 'commission' AND extract_type IN ('N', 'X') GROUP BY ALL),
m AS (SELECT f.writer_id, f.kind, f.effective_on, e.fyc FROM k JOIN e ON e.policy_id = k.policy_id AND e.insured_id = k.insured_id AND e.plan_id = k.plan_id
        AND e.version = k.version AND e.agent_id = k.writer_id JOIN f ON f.policy_id = k.policy_id AND f.coverage_no = k.coverage_no),
h AS (SELECT 'ltd' AS horizon, * FROM m
      UNION ALL SELECT '3m', * FROM m WHERE effective_on BETWEEN CAST({as_of} - INTERVAL 3 MONTH AS DATE) AND {as_of}
      UNION ALL SELECT '12m', * FROM m WHERE effective_on BETWEEN CAST({as_of} - INTERVAL 12 MONTH AS DATE) AND {as_of})
SELECT writer_id, horizon, CAST(sum(fyc) AS DECIMAL(38,2)) AS fyc, CAST(coalesce(sum(fyc) FILTER (WHERE kind = 'B'), 0) AS DECIMAL(38,2)) AS fyc_base,
  CAST(coalesce(sum(fyc) FILTER (WHERE kind <> 'B'), 0) AS DECIMAL(38,2)) AS fyc_rider FROM h GROUP BY writer_id, horizon
