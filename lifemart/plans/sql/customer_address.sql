WITH c AS (
  SELECT * FROM policy_holders
  WHERE client_id IN (SELECT client_id FROM policy_roles WHERE status = 'A' AND role IN ('O', 'I', 'T'))),
p AS (SELECT client_id, address, CASE WHEN regexp_full_match(postcode, '[0-9]{6}') THEN postcode END AS pc FROM c)
SELECT client_id, address, substr(pc, 1, 2) AS province_code, n.n_name AS province_name,
  CASE WHEN n.n_nationkey IS NOT NULL THEN substr(pc, 3, 2) END AS district_code,
  CASE WHEN n.n_nationkey IS NOT NULL THEN substr(pc, 5, 2) END AS ward_code
FROM p LEFT JOIN nation n ON n.n_nationkey = TRY_CAST(substr(pc, 1, 2) AS INTEGER)
