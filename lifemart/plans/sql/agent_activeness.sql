WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
s AS (SELECT DISTINCT writer_id, floor(({as_of} - issued_on) / 30) AS b FROM cur
      WHERE issued_on IS NOT NULL AND issued_on <= {as_of} AND status NOT IN ('A','N','R','X'))
SELECT writer_id, count(*) FILTER (WHERE b <= 2) / 3.0 AS activeness_3, count(*) FILTER (WHERE b <= 11) / 12.0 AS activeness_12
FROM s GROUP BY writer_id
