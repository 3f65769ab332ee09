WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), ro AS (SELECT agent_id, coalesce(award, CASE title WHEN 'S' THEN 'Silver' WHEN 'G' THEN 'Gold' WHEN 'P' THEN 'Platinum' END, 'Unranked') AS tier,
         CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END)) AS INTEGER) AS tenure_months
       FROM agents WHERE channel = 'Agency' AND class_code IN ('01', '98') AND status = '1' AND joined_on <= {as_of}
         AND (terminated_on IS NULL OR terminated_on > {as_of})),
pol AS (SELECT *, ((year({as_of}) * 12 + month({as_of})) - (year(effective_on) * 12 + month(effective_on))) AS k FROM cur WHERE effective_on <= {as_of} AND writer_id IN (SELECT agent_id FROM ro)),
ph AS (SELECT 'm1' AS horizon, * FROM pol WHERE k = 0 UNION ALL SELECT 'm3', * FROM pol WHERE k <= 2
       UNION ALL SELECT 'm6', * FROM pol WHERE k <= 5 UNION ALL SELECT 'm9', * FROM pol WHERE k <= 8
       UNION ALL SELECT 'm12', * FROM pol WHERE k <= 11),
qc AS (SELECT writer_id, horizon, count(*) FILTER (WHERE status NOT IN ('A', 'N', 'R')) AS issued,
         count(*) FILTER (WHERE status IN ('A', 'N')) AS not_taken, count(*) FILTER (WHERE status = 'R') AS rejected,
         count(*) FILTER (WHERE status = 'B') AS lapsed FROM ph GROUP BY ALL)
SELECT writer_id, horizon, not_taken, rejected, lapsed FROM qc WHERE not_taken + rejected + lapsed > 0
