WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
l AS (SELECT DISTINCT client_id, role, policy_id FROM policy_roles WHERE status = 'A' AND role IN ('O', 'I', 'T')),
s AS (SELECT l.client_id, list_sort(list_distinct(list(l.role))) AS roles,
        coalesce(min(p.first_issued_on), min(p.issued_on)) AS first_issue_date,
        min(p.effective_on) AS first_effective, max(p.effective_on) AS last_effective, max(p.restriction) AS restriction
      FROM l JOIN cur p ON p.policy_id = l.policy_id GROUP BY l.client_id)
SELECT * FROM s
