WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits)
SELECT hit_id, product, regexp_replace(login_id, '^\s+|\s+$', '', 'g') AS login_id, hit_at,
  visitor_high || '_' || visitor_low AS visitor_id,
  CASE WHEN lower(os_version) LIKE 'android%' THEN 'Android' ELSE 'iOS' END AS os,
  CASE WHEN excluded = 1 THEN 'excluded'
       WHEN source IN ('5','7','8','9') THEN 'source'
       WHEN visitor_high IS NULL OR visitor_low IS NULL THEN 'visitor'
       WHEN login_id IS NULL OR regexp_replace(login_id, '^\s+|\s+$', '', 'g') = '' THEN 'login'
       WHEN product = 'portal' AND lower(page) NOT IN ('policies', 'home') THEN 'page'
       WHEN product = 'portal' AND lower(host) <> 'portal.insurer.example' THEN 'host'
  END AS reason
FROM h
