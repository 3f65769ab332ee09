WITH s AS (SELECT party_id, CAST(entered_at AS DATE) AS day, code FROM system_entries WHERE kind = 'service' AND CAST(entered_at AS DATE) <= {as_of}),
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY day DESC, code DESC NULLS LAST) AS rn FROM s) WHERE rn = 1)
SELECT h.client_id, h.email,
  (SELECT min(label) FROM code_labels l WHERE l.field = 'occupation' AND l.code = h.occupation_code) AS occupation_label,
  r.code AS service_method_code,
  (SELECT arg_min(label, l.code) FROM code_labels l WHERE l.field = 'service_method' AND substr(l.code, 2, 1) = r.code) AS service_method_label,
  r.day AS service_registered_on,
  CASE WHEN h.client_id IN (SELECT party_id FROM system_entries WHERE kind = 'sms' AND code = 'C' AND CAST(entered_at AS DATE) <= {as_of} AND party_id IS NOT NULL)
    THEN 'Y' ELSE 'N' END AS sms_enrolled
FROM policy_holders h LEFT JOIN r ON r.party_id = h.client_id
