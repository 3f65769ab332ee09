WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
c AS (SELECT p.owner_id, p.policy_id, p.servicer_id, p.writer_id, lower(trim(p.pay_method)) AS m, upper(trim(s.award)) AS award,
        CASE WHEN s.class_code NOT IN ('04','05','97','98') THEN date_diff('day', s.joined_on, CASE WHEN s.terminated_on <= {as_of} THEN s.terminated_on ELSE {as_of} END) / 365.25 END AS years
      FROM (SELECT DISTINCT policy_id, coverage_no FROM coverages WHERE status IN ('1','2','3','5','7')) v JOIN cur p ON p.policy_id = v.policy_id
      JOIN agents w ON w.agent_id = p.writer_id AND w.channel = 'Agency' JOIN agents s ON s.agent_id = p.servicer_id AND s.channel = 'Agency'
      WHERE p.effective_on <= {as_of} AND p.status NOT IN ('6','8')),
u AS (SELECT DISTINCT p.owner_id FROM cur p JOIN agents w ON w.agent_id = p.writer_id JOIN agents s ON s.agent_id = p.servicer_id
      WHERE p.status IN ('1','2','3','5') AND p.effective_on <= {as_of} AND w.class_code IN ('01','97','98') AND s.class_code IN ('01','04','97','98')
        AND (s.terminated_on <= {as_of} OR s.class_code <> '01'))
SELECT owner_id, count(*) AS coverages, count(*) FILTER (WHERE m = 'cash') AS cash, count(*) FILTER (WHERE m = 'cheque') AS cheque,
  count(*) FILTER (WHERE m = 'transfer') AS transfer, count(*) FILTER (WHERE m IS NULL OR m NOT IN ('cash', 'cheque', 'transfer')) AS other_method,
  max(CAST(servicer_id = writer_id AS INT)) AS same_agent, max(CAST(coalesce(award = 'MDRT', false) AS INT)) AS has_mdrt,
  max(CAST(coalesce(award = 'COT', false) AS INT)) AS has_cot, max(CAST(coalesce(award = 'TOT', false) AS INT)) AS has_tot,
  CAST(owner_id IN (SELECT owner_id FROM u) AS INT) AS owner_unassigned, avg(years) AS servicer_years FROM c GROUP BY owner_id
