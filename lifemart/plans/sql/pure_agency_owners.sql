WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE effective_on <= {as_of} AND status IN ('1','2','3','5','7')),
x AS (SELECT p.owner_id, w.channel AS wch FROM p JOIN agents s ON s.agent_id = p.servicer_id AND s.channel = 'Agency'
      LEFT JOIN agents w ON w.agent_id = p.writer_id)
SELECT owner_id, count(*) AS agency_policies FROM x GROUP BY owner_id HAVING bool_and(coalesce(wch = 'Agency', false))
