WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), cv AS (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages),
x AS (SELECT c.policy_id, c.coverage_no, c.plan_id, c.kind, c.insured_id, c.effective_on, c.premium, p.pay_mode, pl.single_premium AS sp,
        p.writer_id, p.owner_id, p.status AS pstatus,
        CASE WHEN p.ended_on IS NULL AND c.deleted_on IS NULL THEN NULL
             WHEN p.ended_on IS NULL THEN c.deleted_on - p.effective_on
             WHEN c.deleted_on IS NULL THEN p.ended_on - p.effective_on
             ELSE least(p.ended_on, c.deleted_on) - p.effective_on END AS days,
        CASE WHEN p.pay_mode IS NULL OR p.pay_mode = 0 THEN NULL ELSE c.premium * 12 / p.pay_mode END AS ape
      FROM cv c JOIN cur p ON p.policy_id = c.policy_id LEFT JOIN plans pl ON pl.plan_id = c.plan_id),
aa AS (SELECT *, CAST(CASE WHEN sp THEN CASE WHEN days <= 21 THEN 0 ELSE premium * 0.1 END
             WHEN days IS NULL OR days >= 365 THEN ape WHEN days <= 21 THEN 0 WHEN pay_mode = 12 THEN ape
             WHEN pay_mode = 1 THEN premium * (floor(days / 31) + 1) WHEN pay_mode = 3 THEN premium * (floor(days / 92) + 1)
             WHEN pay_mode = 6 THEN premium * (floor(days / 183) + 1) ELSE 0 END AS DECIMAL(38,6)) AS credit FROM x),
hm AS (SELECT aa.policy_id, aa.coverage_no, h.margin_agency, h.need,
         row_number() OVER (PARTITION BY aa.policy_id, aa.coverage_no ORDER BY h.valid_from DESC, h.margin_agency DESC NULLS LAST) AS rn
       FROM aa JOIN margin_history h ON h.plan_id = aa.plan_id AND floor(((year(aa.effective_on) - year(h.valid_from)) * 12 + month(aa.effective_on) - month(h.valid_from) + CASE WHEN day(aa.effective_on) = day(h.valid_from) OR (aa.effective_on = last_day(aa.effective_on) AND h.valid_from = last_day(h.valid_from)) THEN 0 ELSE (day(aa.effective_on) - day(h.valid_from)) / 31.0 END)) BETWEEN 0 AND 2),
sn AS (SELECT aa.*, CAST(coalesce(hm.margin_agency, pl.margin_agency) AS DECIMAL(6,4)) AS margin, coalesce(hm.need, pl.need) AS need,
         CAST(aa.credit * coalesce(hm.margin_agency, pl.margin_agency) AS DECIMAL(38,6)) AS nbv
       FROM aa LEFT JOIN hm ON hm.policy_id = aa.policy_id AND hm.coverage_no = aa.coverage_no AND hm.rn = 1
       LEFT JOIN plans pl ON pl.plan_id = aa.plan_id), ro AS (SELECT agent_id, coalesce(award, CASE title WHEN 'S' THEN 'Silver' WHEN 'G' THEN 'Gold' WHEN 'P' THEN 'Platinum' END, 'Unranked') AS tier,
         CAST(floor(((year({as_of}) - year(joined_on)) * 12 + month({as_of}) - month(joined_on) + CASE WHEN day({as_of}) = day(joined_on) OR ({as_of} = last_day({as_of}) AND joined_on = last_day(joined_on)) THEN 0 ELSE (day({as_of}) - day(joined_on)) / 31.0 END)) AS INTEGER) AS tenure_months
       FROM agents WHERE channel = 'Agency' AND class_code IN ('01', '98') AND status = '1' AND joined_on <= {as_of}
         AND (terminated_on IS NULL OR terminated_on > {as_of})),
f AS (SELECT *, ((year({as_of}) * 12 + month({as_of})) - (year(effective_on) * 12 + month(effective_on))) AS k FROM sn WHERE pstatus NOT IN ('A', 'N', 'R') AND effective_on <= {as_of} AND writer_id IN (SELECT agent_id FROM ro)),
hz AS (SELECT 'm1' AS horizon, * FROM f WHERE k = 0 UNION ALL SELECT 'm3', * FROM f WHERE k <= 2
       UNION ALL SELECT 'm6', * FROM f WHERE k <= 5 UNION ALL SELECT 'm9', * FROM f WHERE k <= 8
       UNION ALL SELECT 'm12', * FROM f WHERE k <= 11 UNION ALL SELECT 'ytd', * FROM f WHERE year(effective_on) = year({as_of})
       UNION ALL SELECT 'prior_year', * FROM f WHERE year(effective_on) = year({as_of}) - 1 UNION ALL SELECT 'total', * FROM f), rp AS (SELECT policy_id, owner_id, CASE WHEN rn = 1 THEN 1 ELSE 0 END AS is_first, CASE WHEN rn = 1 THEN 0 ELSE 1 END AS is_repeat
       FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY effective_on, policy_id) AS rn FROM cur
             WHERE status NOT IN ('A', 'N', 'R') AND issued_on IS NOT NULL))
SELECT hz.writer_id, hz.horizon,
  CAST(coalesce(sum(credit) FILTER (WHERE kind = 'R'), 0) AS DECIMAL(38,6)) AS rider_ape,
  CAST(coalesce(sum(credit) FILTER (WHERE rp.is_repeat = 1), 0) AS DECIMAL(38,6)) AS repeat_ape,
  CAST(coalesce(sum(nbv) FILTER (WHERE rp.is_repeat = 1), 0) AS DECIMAL(38,6)) AS repeat_nbv
FROM hz LEFT JOIN rp ON rp.policy_id = hz.policy_id GROUP BY ALL
