WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT *,
        CASE WHEN ended_on IS NOT NULL AND ended_on <= {as_of} THEN ended_on
             WHEN status IN ('F', 'H') AND expiry_on <= {as_of} THEN expiry_on ELSE {as_of} END AS judged_on
      FROM cur WHERE issued_on IS NOT NULL AND effective_on <= {as_of}),
t AS (SELECT owner_id, judged_on,
        CASE WHEN bool_or(judged_on = {as_of} AND (status IN ('1','2','3','5','7') OR ended_on > {as_of})) THEN 'Inforce'
             WHEN judged_on < {as_of} THEN 'Lapsed' ELSE 'Unknown' END AS state,
        count(*) AS policies
      FROM p GROUP BY owner_id, judged_on)
SELECT * FROM t
