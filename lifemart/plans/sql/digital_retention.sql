WITH h AS (SELECT DISTINCT product, regexp_replace(login_id, '^\s+|\s+$', '', 'g') AS login, CAST(date_trunc('month', hit_at + INTERVAL 8 HOUR) AS DATE) AS month
  FROM web_hits
  WHERE excluded <> 1 AND source NOT IN ('5','7','8','9') AND visitor_high IS NOT NULL AND visitor_low IS NOT NULL
    AND regexp_replace(login_id, '^\s+|\s+$', '', 'g') <> ''
    AND (product <> 'portal' OR (lower(page) IN ('policies', 'home') AND lower(host) = 'portal.insurer.example'))
    AND CAST(hit_at + INTERVAL 8 HOUR AS DATE) <= {as_of}),
c AS (SELECT product, CAST(unnest(generate_series(min(month), date_trunc('month', {as_of}), INTERVAL 1 MONTH)) AS DATE) AS month FROM h GROUP BY product)
SELECT last_day(c.month) AS month_end, c.product,
  (SELECT count(*) FROM h WHERE h.product = c.product AND h.month = c.month) AS active,
  (SELECT count(*) FROM h WHERE h.product = c.product AND h.month = c.month
     AND NOT EXISTS (SELECT 1 FROM h p WHERE p.product = h.product AND p.login = h.login AND p.month < h.month)) AS new_users,
  (SELECT count(*) FROM h WHERE h.product = c.product AND h.month = c.month
     AND EXISTS (SELECT 1 FROM h p WHERE p.product = h.product AND p.login = h.login AND p.month = h.month - INTERVAL 1 MONTH)) AS returning,
  (SELECT count(*) FROM h WHERE h.product = c.product AND h.month = c.month
     AND EXISTS (SELECT 1 FROM h p WHERE p.product = h.product AND p.login = h.login AND p.month < h.month)
     AND NOT EXISTS (SELECT 1 FROM h p WHERE p.product = h.product AND p.login = h.login AND p.month = h.month - INTERVAL 1 MONTH)) AS reactivated,
  (SELECT count(*) FROM h WHERE h.product = c.product AND h.month = c.month - INTERVAL 1 MONTH
     AND NOT EXISTS (SELECT 1 FROM h p WHERE p.product = h.product AND p.login = h.login AND p.month = c.month)) AS lost
FROM c
