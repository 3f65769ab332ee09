WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
e AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY ended_on DESC, policy_id) AS rn FROM cur
      WHERE status IN ('A','B','C','D','E','F','H','L','M','T') AND ended_on IS NOT NULL AND ended_on <= {as_of} AND effective_on <= {as_of})
SELECT owner_id, policy_id, status, ended_on, channel_code FROM e WHERE rn = 1
