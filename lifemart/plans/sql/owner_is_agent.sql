WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
pw AS (SELECT DISTINCT owner_id, writer_id FROM cur)
SELECT pw.owner_id, max(CASE WHEN coalesce(h.national_id = a.national_id, false) OR coalesce(
    lower(regexp_replace(regexp_replace(h.full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = lower(regexp_replace(regexp_replace(a.full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AND h.birth_date = a.birth_date
    AND upper(h.sex) = upper(a.sex)
    AND (lower(regexp_replace(h.email, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(a.email, '^\s+|\s+$', '', 'g')) OR h.mobile = a.mobile), false) THEN 1 ELSE 0 END) AS is_agent
FROM pw LEFT JOIN policy_holders h ON h.client_id = pw.owner_id LEFT JOIN agents a ON a.agent_id = pw.writer_id
GROUP BY pw.owner_id
