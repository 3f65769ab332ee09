WITH RECURSIVE cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
e AS (SELECT agent_id, manager_id FROM agents WHERE manager_id <> agent_id AND manager_id IN (SELECT agent_id FROM agents)),
r AS (SELECT manager_id, agent_id, 1 AS steps FROM e
      UNION SELECT e.manager_id, r.agent_id, r.steps + 1 FROM r JOIN e ON e.agent_id = r.manager_id WHERE r.steps < 60),
t AS (SELECT manager_id, agent_id, min(steps) AS steps FROM r WHERE manager_id <> agent_id GROUP BY ALL),
s AS (SELECT p.writer_id, sum(CASE WHEN p.pay_mode > 0 AND p.status NOT IN ('A','N','R','X') THEN c.premium * 12 / p.pay_mode END) AS ape
      FROM (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages) c JOIN cur p ON p.policy_id = c.policy_id
      WHERE c.effective_on BETWEEN CAST({as_of} - INTERVAL 12 MONTH AS DATE) AND {as_of} GROUP BY p.writer_id)
SELECT manager_id, count(*) FILTER (WHERE steps = 1) AS direct_reports, count(*) AS team_size, max(steps) AS levels,
  CAST(coalesce(sum(s.ape), 0) AS DECIMAL(38,6)) AS team_issued_ape FROM t LEFT JOIN s ON s.writer_id = t.agent_id GROUP BY manager_id
