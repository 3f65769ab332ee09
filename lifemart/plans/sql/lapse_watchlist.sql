WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), ro AS (SELECT agent_id, coalesce(award, CASE title WHEN 'S' THEN 'Silver' WHEN 'G' THEN 'Gold' WHEN 'P' THEN 'Platinum' END, 'Unranked') AS tier,
         CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END)) AS INTEGER) AS tenure_months
       FROM agents WHERE channel = 'Agency' AND class_code IN ('01', '98') AND status = '1' AND joined_on <= {as_of}
         AND (terminated_on IS NULL OR terminated_on > {as_of})), ls AS (SELECT * FROM (
  SELECT e.*, row_number() OVER (PARTITION BY e.model, e.entity_id ORDER BY e.scored_at DESC) AS rn
  FROM model_scores e JOIN (SELECT model, max(period) AS up FROM model_scores WHERE period <= {as_of} GROUP BY model) u
    ON u.model = e.model AND e.period = u.up WHERE e.model IN ('lapse')) WHERE rn = 1),
x AS (SELECT p.writer_id, p.policy_id, s.score FROM cur p JOIN ls s ON s.entity_id = p.policy_id
      WHERE p.status IN ('1','2','3','5','7') AND p.writer_id IN (SELECT agent_id FROM ro) AND s.score >= 0.05),
r AS (SELECT *, row_number() OVER (PARTITION BY writer_id ORDER BY score DESC, policy_id) AS rn FROM x)
SELECT writer_id, list(policy_id ORDER BY rn) AS policies, max(score) AS top_score FROM r WHERE rn <= 3 GROUP BY writer_id
