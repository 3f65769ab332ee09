WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1)
SELECT owner_id, min(expiry_on) FILTER (WHERE expiry_on >= {as_of}) AS next_expiry, max(face_amount) AS max_face
FROM cur WHERE effective_on <= {as_of} GROUP BY owner_id
