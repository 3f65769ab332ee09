WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
f AS (SELECT c.effective_on, p.writer_id, CASE WHEN p.pay_mode <> 0 THEN c.premium * 12 / p.pay_mode END AS ape, pl.need,
        p.status NOT IN ('A','N','R','X') AS issued, coalesce(p.status IN ('A','N') AND p.ended_on <= {as_of}, false) AS nt, coalesce(p.status IN ('R','X') AND p.ended_on <= {as_of}, false) AS rj
      FROM (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages) c JOIN cur p ON p.policy_id = c.policy_id LEFT JOIN plans pl ON pl.plan_id = c.plan_id WHERE c.effective_on <= {as_of}),
h AS (SELECT 'ltd' AS horizon, * FROM f
      UNION ALL SELECT '3m', * FROM f WHERE effective_on BETWEEN CAST({as_of} - INTERVAL 3 MONTH AS DATE) AND {as_of}
      UNION ALL SELECT '12m', * FROM f WHERE effective_on BETWEEN CAST({as_of} - INTERVAL 12 MONTH AS DATE) AND {as_of})
SELECT writer_id, horizon, count(*) FILTER (WHERE nt) AS not_taken, CAST(sum(ape) FILTER (WHERE nt) AS DECIMAL(38,6)) AS not_taken_ape,
  count(*) FILTER (WHERE rj) AS rejected, CAST(sum(ape) FILTER (WHERE rj) AS DECIMAL(38,6)) AS rejected_ape,
  count(*) FILTER (WHERE issued AND need = 'accident') AS accident, count(*) FILTER (WHERE issued AND need = 'critical_illness') AS critical_illness,
  count(*) FILTER (WHERE issued AND need = 'disability') AS disability, count(*) FILTER (WHERE issued AND need = 'glh') AS glh,
  count(*) FILTER (WHERE issued AND need = 'investment') AS investment, count(*) FILTER (WHERE issued AND need = 'life') AS life,
  count(*) FILTER (WHERE issued AND need = 'savings') AS savings, count(*) FILTER (WHERE issued AND need = 'medical') AS medical
FROM h GROUP BY writer_id, horizon
