WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), rr AS (SELECT *, row_number() OVER (PARTITION BY entity_id, model ORDER BY scored_at DESC) AS rn FROM model_scores
       WHERE entity_kind = 'client' AND period = last_day({as_of})
         AND model IN ('product_health_base', 'product_investment', 'product_health_rider', 'product_riders')),
rw AS (SELECT entity_id AS client_id,
         coalesce(max(score) FILTER (WHERE model = 'product_health_base'), 0) AS hb,
         coalesce(max(score) FILTER (WHERE model = 'product_investment'), 0) AS inv,
         coalesce(max(score) FILTER (WHERE model = 'product_health_rider'), 0) AS hr,
         coalesce(max(score) FILTER (WHERE model = 'product_riders'), 0) AS rd
       FROM rr WHERE rn = 1 GROUP BY entity_id),
recs AS (SELECT client_id, CASE WHEN hb >= greatest(hb, inv, hr, rd) THEN 'health_base' WHEN inv >= greatest(hb, inv, hr, rd) THEN 'investment'
           WHEN hr >= greatest(hb, inv, hr, rd) THEN 'health_rider' ELSE 'riders' END AS best, hb, hr, rd FROM rw), pr AS (SELECT * FROM (
  SELECT e.*, row_number() OVER (PARTITION BY e.model, e.entity_id ORDER BY e.scored_at DESC) AS rn
  FROM model_scores e JOIN (SELECT model, max(period) AS up FROM model_scores WHERE period <= {as_of} GROUP BY model) u
    ON u.model = e.model AND e.period = u.up WHERE e.model IN ('propensity')) WHERE rn = 1),
oa AS (SELECT owner_id, writer_id AS agent_id FROM (
         SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY effective_on DESC, policy_id DESC) AS rn FROM cur
         WHERE issued_on IS NOT NULL) WHERE rn = 1),
t AS (SELECT oa.agent_id, oa.owner_id, row_number() OVER (PARTITION BY oa.agent_id ORDER BY pr.score DESC NULLS LAST, oa.owner_id) AS r10
      FROM oa JOIN pr ON pr.entity_id = oa.owner_id AND pr.entity_kind = 'client'),
k AS (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY r10) AS r3 FROM t
      WHERE r10 <= 10 AND owner_id IN (SELECT client_id FROM recs))
SELECT agent_id, list(owner_id ORDER BY r3) AS owners FROM k WHERE r3 <= 3 GROUP BY agent_id
