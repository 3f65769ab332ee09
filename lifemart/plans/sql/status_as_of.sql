WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < CAST({as_of} + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1)
SELECT policy_id,
  CASE WHEN status IN ('1','2','3','5','7') OR (status IN ('B','D','E','F','H','M','T','X') AND ended_on > {as_of}) THEN 1 ELSE 0 END AS in_force,
  CASE WHEN status IN ('B','E') AND (ended_on IS NOT NULL AND ended_on <= {as_of}) THEN 1 ELSE 0 END AS lapsed,
  CASE WHEN status IN ('F','H') AND (ended_on IS NOT NULL AND ended_on <= {as_of}) THEN 1 ELSE 0 END AS matured,
  CASE WHEN status IN ('A','N') AND (ended_on IS NOT NULL AND ended_on <= {as_of}) THEN 1 ELSE 0 END AS not_taken,
  CASE WHEN status IN ('R','X') AND (ended_on IS NOT NULL AND ended_on <= {as_of}) THEN 1 ELSE 0 END AS rejected,
  CASE WHEN status IN ('D','M','T') AND (ended_on IS NOT NULL AND ended_on <= {as_of}) THEN 1 ELSE 0 END AS claimed,
  CASE WHEN issued_on IS NOT NULL AND issued_on <= {as_of} THEN 1 ELSE 0 END AS issued
FROM cur WHERE effective_on <= {as_of}
