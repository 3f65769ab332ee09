WITH ro AS (SELECT agent_id, coalesce(award, CASE title WHEN 'S' THEN 'Silver' WHEN 'G' THEN 'Gold' WHEN 'P' THEN 'Platinum' END, 'Unranked') AS tier,
         CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END)) AS INTEGER) AS tenure_months
       FROM agents WHERE channel = 'Agency' AND class_code IN ('01', '98') AND status = '1' AND joined_on <= {as_of}
         AND (terminated_on IS NULL OR terminated_on > {as_of}))
SELECT agent_id, tier, tenure_months, CAST(tenure_months // 12 AS VARCHAR) || 'y ' || CAST(tenure_months % 12 AS VARCHAR) || 'm' AS tenure_text FROM ro
