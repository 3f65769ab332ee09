WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
o AS (SELECT owner_id, CAST(sum(ape) AS DOUBLE) / 23.145 AS total_ape,
        count(DISTINCT policy_id) FILTER (WHERE effective_on <= CAST({as_of} - INTERVAL 120 MONTH AS DATE)) AS long_policies
      FROM cur WHERE status IN ('1','2','3','5','7') AND effective_on <= {as_of} GROUP BY owner_id)
SELECT owner_id, total_ape, long_policies,
  CASE WHEN total_ape >= 12961.76 THEN 'elite' WHEN total_ape >= 6480.88 THEN 'platinum' WHEN total_ape >= 2808.38 THEN 'gold'
       WHEN total_ape >= 864.12 AND long_policies > 0 THEN 'silver' ELSE 'other' END AS tier
FROM o
