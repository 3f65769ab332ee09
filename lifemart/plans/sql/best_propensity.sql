WITH r AS (SELECT *, row_number() OVER (PARTITION BY entity_id, model ORDER BY scored_at DESC) AS rn FROM model_scores
           WHERE entity_kind = 'client' AND starts_with(model, 'decile_') AND period = last_day({as_of})),
o AS (SELECT entity_id, decile, model, row_number() OVER (PARTITION BY entity_id ORDER BY decile, model) AS k
      FROM r WHERE rn = 1 AND decile IS NOT NULL)
SELECT entity_id AS client_id, decile AS best_decile, model AS best_model FROM o WHERE k = 1
