WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
v AS (SELECT regexp_replace(login_id, '^\s+|\s+$', '', 'g') AS login, hit_at FROM h
      WHERE product = 'portal' AND hit_at < CAST({as_of} + INTERVAL 1 DAY AS TIMESTAMP) AND excluded = 0 AND source NOT IN ('5','7','8','9') AND visitor_high IS NOT NULL AND visitor_low IS NOT NULL
        AND lower(page) IN ('policies', 'home') AND lower(host) = 'portal.insurer.example'),
r AS (SELECT login, hit_at, row_number() OVER (PARTITION BY login ORDER BY hit_at) AS rn FROM v),
a AS (SELECT login, min(hit_at) AS registered_at, max(hit_at) FILTER (WHERE rn > 1) AS last_login_at, count(*) AS hits FROM r GROUP BY login)
SELECT c.client_id, c.portal_login, a.registered_at, a.last_login_at, a.hits
FROM policy_holders c JOIN a ON c.portal_login = a.login
