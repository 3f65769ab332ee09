WITH e AS (SELECT * FROM model_scores WHERE period <= {as_of}),
u AS (SELECT model, max(period) AS used_period FROM e GROUP BY model),
r AS (SELECT e.*, u.used_period, row_number() OVER (PARTITION BY e.model, e.entity_id ORDER BY e.scored_at DESC) AS rn
      FROM e JOIN u ON e.model = u.model AND e.period = u.used_period)
SELECT model, entity_kind, entity_id, used_period, score, decile FROM r WHERE rn = 1
