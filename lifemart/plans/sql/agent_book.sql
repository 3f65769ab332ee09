WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < CAST({as_of} + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE effective_on <= {as_of} AND issued_on IS NOT NULL),
o AS (SELECT owner_id, min(effective_on) AS joined_on,
        max(CASE WHEN status IN ('1','2','3','5','7') OR (status IN ('B','D','E','F','H','M','T','X') AND ended_on > {as_of}) THEN 1 ELSE 0 END) AS is_active,
        max(effective_on) AS lastb, max(ended_on) FILTER (WHERE ended_on <= {as_of}) AS last_ended
      FROM p GROUP BY owner_id),
rel AS (SELECT owner_id, joined_on, is_active,
          CASE WHEN {as_of} - joined_on <= 365 THEN 1 ELSE 0 END AS is_new,
          CASE WHEN NOT ({as_of} - joined_on <= 365) AND lastb > {as_of} - 365 THEN 1 ELSE 0 END AS bought_last_year,
          last_ended,
          CAST(CASE WHEN is_active = 1 THEN {as_of} - joined_on ELSE last_ended - joined_on END AS INTEGER) AS tenure_days
        FROM o),
b AS (SELECT DISTINCT servicer_id, owner_id FROM p WHERE servicer_id IS NOT NULL)
SELECT b.servicer_id, count(*) AS customers, count(*) FILTER (WHERE r.is_active = 1) AS active,
  count(*) - count(*) FILTER (WHERE r.is_active = 1) AS terminated,
  count(*) FILTER (WHERE r.is_new = 1) AS new, count(*) - count(*) FILTER (WHERE r.is_new = 1) AS existing,
  min(r.tenure_days) FILTER (WHERE r.is_active = 1) AS min_tenure, max(r.tenure_days) FILTER (WHERE r.is_active = 1) AS max_tenure,
  avg(r.tenure_days) FILTER (WHERE r.is_active = 1) AS mean_tenure, sum(r.tenure_days) AS total_tenure
FROM b LEFT JOIN rel r ON r.owner_id = b.owner_id GROUP BY b.servicer_id
