WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
l AS (SELECT DISTINCT client_id, role, policy_id FROM policy_roles WHERE status = 'A' AND role IN ('O', 'I', 'T')),
s AS (SELECT l.client_id, list_sort(list_distinct(list(l.role))) AS roles,
        coalesce(min(p.first_issued_on), min(p.issued_on)) AS first_issue_date,
        min(p.effective_on) AS first_effective, max(p.effective_on) AS last_effective, max(p.restriction) AS restriction
      FROM l JOIN cur p ON p.policy_id = l.policy_id GROUP BY l.client_id),
j AS (SELECT s.*, coalesce(s.first_issue_date, s.first_effective) AS joined_on, h.birth_date, h.sex
      FROM s LEFT JOIN policy_holders h ON h.client_id = s.client_id)
SELECT client_id, joined_on,
  CASE WHEN birth_date IS NOT NULL AND birth_date <= {as_of} THEN CAST(floor(((year({as_of}) - year(birth_date)) * 12 + month({as_of}) - month(birth_date) + CASE WHEN day({as_of}) = day(birth_date) OR ({as_of} = last_day({as_of}) AND birth_date = last_day(birth_date)) THEN 0 ELSE (day({as_of}) - day(birth_date)) / 31.0 END) / 12) AS INTEGER) END AS age,
  CASE WHEN joined_on IS NOT NULL AND joined_on <= {as_of} THEN CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END) / 12) AS INTEGER) END AS vintage_years,
  CASE WHEN upper(trim(sex)) = 'G' THEN 1 ELSE 0 END AS is_company,
  CASE WHEN joined_on > CAST({as_of} - INTERVAL 3 MONTH AS DATE) THEN 1 ELSE 0 END AS is_new,
  CASE WHEN last_effective >= CAST({as_of} - INTERVAL 36 MONTH AS DATE) THEN 1 ELSE 0 END AS is_active,
  CASE WHEN restriction IS NOT NULL THEN 1 ELSE 0 END AS is_restricted
FROM j
