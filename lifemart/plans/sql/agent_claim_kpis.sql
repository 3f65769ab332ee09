WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), ro AS (SELECT agent_id, coalesce(award, CASE title WHEN 'S' THEN 'Silver' WHEN 'G' THEN 'Gold' WHEN 'P' THEN 'Platinum' END, 'Unranked') AS tier,
         CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END)) AS INTEGER) AS tenure_months
       FROM agents WHERE channel = 'Agency' AND class_code IN ('01', '98') AND status = '1' AND joined_on <= {as_of}
         AND (terminated_on IS NULL OR terminated_on > {as_of})),
x AS (SELECT c.*, p.writer_id FROM claims c JOIN cur p ON p.policy_id = c.policy_id
      WHERE p.writer_id IN (SELECT agent_id FROM ro) AND c.received_on BETWEEN CAST({as_of} - INTERVAL 36 MONTH AS DATE) + 1 AND {as_of})
SELECT writer_id, count(*) AS claims, CAST(sum(claimed_amount) AS DECIMAL(28,2)) AS claimed,
  count(*) FILTER (WHERE status = 'A') AS approved,
  CAST(sum(approved_amount) FILTER (WHERE status = 'A') AS DECIMAL(28,2)) AS approved_amount,
  count(*) FILTER (WHERE status = 'A') / count(*) AS approval_rate,
  count(*) FILTER (WHERE status = 'I' AND received_on > CAST({as_of} - INTERVAL 12 MONTH AS DATE)) AS pending_1y
FROM x GROUP BY writer_id
