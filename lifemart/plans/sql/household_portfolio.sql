WITH RECURSIVE cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < CAST({as_of} + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1),
p AS (SELECT policy_id, owner_id, ape FROM cur WHERE effective_on <= {as_of}
  AND (status IN ('1','2','3','5','7') OR (status IN ('B','D','E','F','H','M','T','X') AND ended_on > {as_of}))),
c AS (SELECT p.owner_id, v.insured_id, v.relationship FROM (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages) v JOIN p ON p.policy_id = v.policy_id
  WHERE v.effective_on <= {as_of} AND (v.deleted_on IS NULL OR v.deleted_on > {as_of})),
people AS (SELECT owner_id AS client_id FROM p UNION SELECT insured_id FROM c),
link AS (SELECT owner_id AS a, insured_id AS b FROM c WHERE relationship IN ('02', '03') UNION SELECT insured_id, owner_id FROM c WHERE relationship IN ('02', '03')),
reach AS (SELECT client_id, client_id AS other FROM people UNION SELECT r.client_id, l.b FROM reach r JOIN link l ON l.a = r.other),
root AS (SELECT client_id, min(other) AS household_id FROM reach GROUP BY client_id),
o AS (SELECT owner_id, count(*) AS policies, sum(ape) AS ape FROM p GROUP BY owner_id)
SELECT household_id, count(*) AS members, count(o.owner_id) AS owners, CAST(coalesce(sum(o.policies), 0) AS BIGINT) AS policies,
  CAST(coalesce(sum(o.ape), 0) AS DECIMAL(38,2)) AS total_ape
FROM root LEFT JOIN o ON o.owner_id = root.client_id GROUP BY household_id
