WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < {as_of} + 1) WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, period ORDER BY scored_at DESC) AS rn FROM model_scores
        WHERE model = 'lapse' AND entity_kind = 'policy' AND period < {as_of}) WHERE rn = 1),
h AS (SELECT s.period, s.decile, s.score, coalesce(p.status = 'B' AND p.ended_on > s.period AND p.ended_on <= {as_of}, false) AS lapsed
      FROM s JOIN cur p ON p.policy_id = s.entity_id WHERE p.effective_on <= s.period AND (p.status IN ('1','2','3','5','7')
        OR (p.status IN ('B','D','E','F','H','M','T','X') AND p.ended_on > s.period))),
m AS (SELECT period, avg(CAST(lapsed AS INT)) AS rate FROM h GROUP BY period)
SELECT h.period, decile, count(*) AS policies, count(*) FILTER (WHERE lapsed) AS lapsed, avg(CAST(lapsed AS INT)) AS lapse_rate,
  CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS mean_score, CASE WHEN any_value(m.rate) > 0 THEN avg(CAST(lapsed AS INT)) / any_value(m.rate) END AS lift
FROM h JOIN m ON m.period = h.period GROUP BY h.period, decile
