WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1)
SELECT owner_id, max(ended_on) FILTER (WHERE ended_on <= {as_of}) AS last_ended, count(*) AS policies
FROM cur WHERE effective_on <= {as_of} GROUP BY owner_id HAVING NOT bool_or(status IN ('1','2','3','5','7'))
