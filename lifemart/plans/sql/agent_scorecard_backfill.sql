WITH e AS (SELECT last_day(CAST({as_of} - to_months(CAST(n AS INTEGER)) AS DATE)) AS month_end FROM range(12) t(n)),
k AS (SELECT e.month_end, p.*, row_number() OVER (PARTITION BY e.month_end, p.policy_id ORDER BY p.loaded_at DESC) AS rn
  FROM e JOIN policies p ON p.loaded_at < CAST(e.month_end + INTERVAL 1 DAY AS TIMESTAMP)),
c AS (SELECT *, last_day(CAST(month_end - INTERVAL 12 MONTH AS DATE)) AS before FROM k WHERE rn = 1 AND effective_on <= month_end AND issued_on <= month_end)
SELECT month_end, writer_id, count(*) AS policies, count(DISTINCT owner_id) AS owners,
  count(*) FILTER (status IN ('1','2','3','5','7') OR (status IN ('B','D','E','F','H','M','T','X') AND ended_on > month_end)) AS in_force,
  count(*) FILTER (issued_on > before) AS issued_12m,
  CAST(coalesce(sum(ape) FILTER (issued_on > before), 0) AS DECIMAL(38,2)) AS ape_12m,
  count(*) FILTER (status IN ('B','E') AND ended_on <= month_end AND ended_on > before) AS lapsed_12m
FROM c GROUP BY month_end, writer_id
