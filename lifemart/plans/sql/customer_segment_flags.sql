WITH i AS (SELECT DISTINCT entity_id AS client_id, period, city, life_stage, upper(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS address,
    upper(regexp_replace(occupation_code, '^\s+|\s+$', '', 'g')) AS occupation
  FROM monthly_images WHERE entity_kind = 'client' AND period <= {as_of}),
last_image AS (SELECT client_id, arg_max(struct_pack(city := city, life_stage := life_stage), period) AS x FROM i GROUP BY client_id),
a AS (SELECT client_id, max(period) FILTER (address <> before) AS changed FROM (
    SELECT client_id, period, address, lag(address) OVER (PARTITION BY client_id ORDER BY period) AS before FROM i WHERE address IS NOT NULL) GROUP BY client_id),
o AS (SELECT client_id, max(period) FILTER (occupation <> before) AS changed FROM (
    SELECT client_id, period, occupation, lag(occupation) OVER (PARTITION BY client_id ORDER BY period) AS before FROM i WHERE occupation IS NOT NULL) GROUP BY client_id),
e AS (SELECT last_day(CAST({as_of} - INTERVAL 1 MONTH AS DATE)) AS m1, last_day(CAST({as_of} - INTERVAL 3 MONTH AS DATE)) AS m3,
    last_day(CAST({as_of} - INTERVAL 6 MONTH AS DATE)) AS m6, last_day(CAST({as_of} - INTERVAL 12 MONTH AS DATE)) AS m12)
SELECT l.client_id,
  CASE WHEN x.city = 'Hồ Chí Minh' THEN 1 ELSE 0 END AS city_hcm, CASE WHEN x.city = 'Hà Nội' THEN 1 ELSE 0 END AS city_hn,
  CASE WHEN x.city = 'Đà Nẵng' THEN 1 ELSE 0 END AS city_dn, CASE WHEN x.city NOT IN ('Hồ Chí Minh', 'Hà Nội', 'Đà Nẵng') THEN 1 ELSE 0 END AS city_other,
  CASE WHEN x.life_stage = 'Adult Self Insured' THEN 1 ELSE 0 END AS adult_self_insured, CASE WHEN x.life_stage = 'Family' THEN 1 ELSE 0 END AS family,
  CASE WHEN x.life_stage = 'Family with Kids' THEN 1 ELSE 0 END AS family_with_kids, CASE WHEN x.life_stage = 'Empty Nester' THEN 1 ELSE 0 END AS empty_nester,
  CASE WHEN x.life_stage = 'Undefined Segmentation' THEN 1 ELSE 0 END AS undefined_segment, CASE WHEN h.sex IN ('M', 'm') THEN 1 ELSE 0 END AS male,
  CASE WHEN a.changed > m1 THEN 1 ELSE 0 END AS address_changed_1, CASE WHEN a.changed > m3 THEN 1 ELSE 0 END AS address_changed_3,
  CASE WHEN a.changed > m6 THEN 1 ELSE 0 END AS address_changed_6, CASE WHEN a.changed > m12 THEN 1 ELSE 0 END AS address_changed_12,
  CASE WHEN o.changed > m1 THEN 1 ELSE 0 END AS occupation_changed_1, CASE WHEN o.changed > m3 THEN 1 ELSE 0 END AS occupation_changed_3,
  CASE WHEN o.changed > m6 THEN 1 ELSE 0 END AS occupation_changed_6, CASE WHEN o.changed > m12 THEN 1 ELSE 0 END AS occupation_changed_12
FROM last_image l CROSS JOIN e LEFT JOIN a ON a.client_id = l.client_id LEFT JOIN o ON o.client_id = l.client_id
LEFT JOIN policy_holders h ON h.client_id = l.client_id
