WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
v AS (SELECT regexp_replace(login_id, '^\s+|\s+$', '', 'g') AS login, CAST(hit_at AS DATE) AS d FROM h
      WHERE product = 'app' AND excluded = 0 AND source NOT IN ('5','7','8','9') AND visitor_high IS NOT NULL AND visitor_low IS NOT NULL AND CAST(hit_at AS DATE) <= {as_of}),
w AS (SELECT login, d, min(d) OVER (PARTITION BY login) AS f FROM v)
SELECT c.client_id, min(w.f) AS first_day, max(w.d) FILTER (WHERE w.d > w.f) AS last_login_day, count(DISTINCT w.d) AS active_days
FROM policy_holders c JOIN w ON c.portal_login = w.login GROUP BY c.client_id
