WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
e AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY effective_on, policy_id) AS rn FROM cur WHERE effective_on <= {as_of})
SELECT owner_id, policy_id, effective_on, plan_id, channel_code AS acquisition_channel FROM e WHERE rn = 1
