WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
v AS (SELECT 'ape' AS measure, CAST(ape AS DOUBLE) AS x FROM cur UNION ALL SELECT 'modal_premium', CAST(modal_premium AS DOUBLE) FROM cur
      UNION ALL SELECT 'face_amount', CAST(face_amount AS DOUBLE) FROM cur)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
  quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v WHERE x IS NOT NULL GROUP BY measure
