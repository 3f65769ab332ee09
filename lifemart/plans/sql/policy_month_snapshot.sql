WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < CAST({as_of} + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1)
SELECT {as_of} AS image_date, policy_id, owner_id, writer_id, servicer_id, plan_id, status,
  CASE WHEN status IN ('A','B','C','D','E','F','H','L','M','N','R','T','X') AND ended_on > {as_of} THEN 'ended_later' ELSE status END AS status_at,
  effective_on, ended_on, ape
FROM cur WHERE effective_on <= {as_of}
