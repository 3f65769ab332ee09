WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE status IN ('1','2','3','5') AND effective_on <= {as_of}),
x AS (SELECT p.policy_id, p.owner_id,
        CASE WHEN s.terminated_on <= {as_of} THEN 'orphaned'
             WHEN s.class_code = '01' AND p.servicer_id = p.writer_id THEN 'original'
             WHEN s.class_code = '01' THEN 'reassigned'
             WHEN s.class_code = '04' THEN 'orphaned_collector' ELSE 'orphaned_manager' END AS st
      FROM p JOIN agents w ON w.agent_id = p.writer_id AND w.class_code IN ('01','97','98')
             JOIN agents s ON s.agent_id = p.servicer_id AND s.class_code IN ('01','04','97','98'))
SELECT policy_id, owner_id, st AS orphan_status,
  max(CASE WHEN st NOT IN ('original', 'reassigned') THEN 1 ELSE 0 END) OVER (PARTITION BY owner_id) AS owner_unassigned FROM x
