WITH rr AS (SELECT *, row_number() OVER (PARTITION BY entity_id, model ORDER BY scored_at DESC) AS rn FROM model_scores
       WHERE entity_kind = 'client' AND period = last_day({as_of})
         AND model IN ('product_health_base', 'product_investment', 'product_health_rider', 'product_riders')),
rw AS (SELECT entity_id AS client_id,
         coalesce(max(score) FILTER (WHERE model = 'product_health_base'), 0) AS hb,
         coalesce(max(score) FILTER (WHERE model = 'product_investment'), 0) AS inv,
         coalesce(max(score) FILTER (WHERE model = 'product_health_rider'), 0) AS hr,
         coalesce(max(score) FILTER (WHERE model = 'product_riders'), 0) AS rd
       FROM rr WHERE rn = 1 GROUP BY entity_id),
recs AS (SELECT client_id, CASE WHEN hb >= greatest(hb, inv, hr, rd) THEN 'health_base' WHEN inv >= greatest(hb, inv, hr, rd) THEN 'investment'
           WHEN hr >= greatest(hb, inv, hr, rd) THEN 'health_rider' ELSE 'riders' END AS best, hb, hr, rd FROM rw)
SELECT client_id, best, CASE WHEN hb > 0.1 THEN 1 ELSE 0 END AS mark_health_base,
  CASE WHEN best = 'investment' THEN 1 ELSE 0 END AS mark_investment,
  CASE WHEN hr > 0.1 THEN 1 ELSE 0 END AS mark_health_rider, CASE WHEN rd > 0.1 THEN 1 ELSE 0 END AS mark_riders FROM recs
