WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < {as_of} + 1) WHERE rn = 1),
d AS (SELECT 'b' AS k, CAST({as_of} - INTERVAL 12 MONTH AS DATE) AS day UNION ALL SELECT 'n', {as_of}),
o AS (SELECT k, owner_id, coalesce(CAST(sum(ape) AS DOUBLE) / 23.145, 0) AS ape,
        count(*) FILTER (WHERE effective_on <= CAST(day - INTERVAL 120 MONTH AS DATE)) AS old
      FROM cur, d WHERE effective_on <= day AND (status IN ('1','2','3','5','7') OR (status IN ('B','D','E','F','H','M','T','X') AND ended_on > day))
      GROUP BY k, owner_id),
t AS (SELECT *, CASE WHEN ape >= 12961.76 THEN 'elite' WHEN ape >= 6480.88 THEN 'platinum' WHEN ape >= 2808.38 THEN 'gold'
        WHEN ape >= 864.12 AND old > 0 THEN 'silver' ELSE 'other' END AS tier FROM o)
SELECT coalesce(b.tier, 'none') AS tier_before, coalesce(n.tier, 'none') AS tier_now, count(*) AS owners,
  sum(coalesce(b.ape, 0)) AS ape_before, sum(coalesce(n.ape, 0)) AS ape_now
FROM (SELECT * FROM t WHERE k = 'b') b FULL JOIN (SELECT * FROM t WHERE k = 'n') n ON b.owner_id = n.owner_id GROUP BY 1, 2
