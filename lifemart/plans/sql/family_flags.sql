WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), cv AS (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages),
x AS (SELECT p.owner_id, c.relationship AS r FROM cur p JOIN cv c ON c.policy_id = p.policy_id WHERE p.issued_on <= {as_of}),
f AS (SELECT owner_id, max(CASE WHEN r IN ('05') THEN 1 ELSE 0 END) AS grandparent, max(CASE WHEN r IN ('51','52') THEN 1 ELSE 0 END) AS parent, max(CASE WHEN r IN ('02') THEN 1 ELSE 0 END) AS spouse, max(CASE WHEN r IN ('03') THEN 1 ELSE 0 END) AS child, max(CASE WHEN r IN ('04') THEN 1 ELSE 0 END) AS sibling, max(CASE WHEN r IN ('10','31') THEN 1 ELSE 0 END) AS other FROM x GROUP BY owner_id)
SELECT *, greatest(grandparent, parent, spouse, child, sibling, other) AS any_family FROM f WHERE greatest(grandparent, parent, spouse, child, sibling, other) = 1
