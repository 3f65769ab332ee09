WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), ro AS (SELECT agent_id, coalesce(award, CASE title WHEN 'S' THEN 'Silver' WHEN 'G' THEN 'Gold' WHEN 'P' THEN 'Platinum' END, 'Unranked') AS tier,
         CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END)) AS INTEGER) AS tenure_months
       FROM agents WHERE channel = 'Agency' AND class_code IN ('01', '98') AND status = '1' AND joined_on <= {as_of}
         AND (terminated_on IS NULL OR terminated_on > {as_of})),
p AS (SELECT * FROM cur WHERE issued_on IS NOT NULL AND status NOT IN ('A', 'N', 'R') AND effective_on <= {as_of}
      AND writer_id IN (SELECT agent_id FROM ro))
SELECT writer_id, count(DISTINCT policy_id) AS issued,
  1 - count(DISTINCT policy_id) FILTER (WHERE status = 'B' AND ended_on <= {as_of} AND ((year(ended_on) - year(issued_on)) * 12 + month(ended_on) - month(issued_on) + CASE WHEN day(ended_on) = day(issued_on) OR (ended_on = last_day(ended_on) AND issued_on = last_day(issued_on)) THEN 0 ELSE (day(ended_on) - day(issued_on)) / 31.0 END) < 14) / count(DISTINCT policy_id) AS persistency_14,
  1 - count(DISTINCT policy_id) FILTER (WHERE status = 'B' AND ended_on <= {as_of} AND ((year(ended_on) - year(issued_on)) * 12 + month(ended_on) - month(issued_on) + CASE WHEN day(ended_on) = day(issued_on) OR (ended_on = last_day(ended_on) AND issued_on = last_day(issued_on)) THEN 0 ELSE (day(ended_on) - day(issued_on)) / 31.0 END) < 20) / count(DISTINCT policy_id) AS persistency_20,
  1 - count(DISTINCT policy_id) FILTER (WHERE status = 'B' AND ended_on <= {as_of} AND ((year(ended_on) - year(issued_on)) * 12 + month(ended_on) - month(issued_on) + CASE WHEN day(ended_on) = day(issued_on) OR (ended_on = last_day(ended_on) AND issued_on = last_day(issued_on)) THEN 0 ELSE (day(ended_on) - day(issued_on)) / 31.0 END) < 26) / count(DISTINCT policy_id) AS persistency_26
FROM p GROUP BY writer_id
