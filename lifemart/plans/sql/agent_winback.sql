WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1),
p AS (SELECT *,
        CASE WHEN ended_on IS NOT NULL AND ended_on <= {as_of} THEN ended_on
             WHEN status IN ('F', 'H') AND expiry_on <= {as_of} THEN expiry_on ELSE {as_of} END AS judged_on
      FROM cur WHERE issued_on IS NOT NULL AND effective_on <= {as_of}),
t AS (SELECT owner_id, judged_on,
        CASE WHEN bool_or(judged_on = {as_of} AND (status IN ('1','2','3','5','7') OR ended_on > {as_of})) THEN 'Inforce'
             WHEN judged_on < {as_of} THEN 'Lapsed' ELSE 'Unknown' END AS state,
        count(*) AS policies
      FROM p GROUP BY owner_id, judged_on),
s AS (SELECT owner_id, judged_on, state, lead(judged_on) OVER w AS next_on, lead(state) OVER w AS next_state
      FROM t WINDOW w AS (PARTITION BY owner_id ORDER BY judged_on)),
pairs AS (SELECT owner_id, judged_on AS lapsed_on, next_on AS inforce_on FROM s WHERE state = 'Lapsed' AND next_state = 'Inforce'),
wb AS (SELECT c.owner_id, c.policy_id, pr.lapsed_on, c.effective_on, c.servicer_id,
         CAST(floor(((year(c.effective_on) - year(pr.lapsed_on)) * 12 + month(c.effective_on) - month(pr.lapsed_on) + CASE WHEN day(c.effective_on) = day(pr.lapsed_on) OR (c.effective_on = last_day(c.effective_on) AND pr.lapsed_on = last_day(pr.lapsed_on)) THEN 0 ELSE (day(c.effective_on) - day(pr.lapsed_on)) / 31.0 END)) AS INTEGER) AS gap_months,
         CASE WHEN c.effective_on - pr.lapsed_on < 180 THEN 1 ELSE 0 END AS within_180,
         CAST(floor(((year({as_of}) - year(c.effective_on)) * 12 + month({as_of}) - month(c.effective_on) + CASE WHEN day({as_of}) = day(c.effective_on) OR ({as_of} = last_day({as_of}) AND c.effective_on = last_day(c.effective_on)) THEN 0 ELSE (day({as_of}) - day(c.effective_on)) / 31.0 END)) AS INTEGER) AS recency_months
       FROM pairs pr JOIN cur c ON c.owner_id = pr.owner_id AND c.issued_on IS NOT NULL
        AND c.effective_on > pr.lapsed_on AND c.effective_on <= pr.inforce_on)
SELECT servicer_id, count(DISTINCT owner_id) FILTER (WHERE within_180 = 1) AS winback_customers,
  avg(gap_months) FILTER (WHERE within_180 = 1) AS mean_gap, avg(recency_months) FILTER (WHERE within_180 = 1) AS mean_recency,
  count(*) FILTER (WHERE within_180 = 1) / count(*) AS share_180
FROM wb WHERE servicer_id IS NOT NULL GROUP BY servicer_id
