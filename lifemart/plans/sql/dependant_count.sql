WITH r AS (SELECT DISTINCT policy_id, role, client_id FROM policy_roles WHERE status = 'A'),
o AS (SELECT DISTINCT policy_id, client_id AS owner_id FROM r WHERE role = 'O')
SELECT o.owner_id, CASE WHEN count(DISTINCT i.client_id) > 0 THEN count(DISTINCT i.client_id) END AS dependants
FROM o LEFT JOIN r i ON i.policy_id = o.policy_id AND i.role IN ('I', 'T') AND i.client_id <> o.owner_id
GROUP BY o.owner_id
