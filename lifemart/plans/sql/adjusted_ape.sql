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
             WHEN pay_mode = 6 THEN premium * (floor(days / 183) + 1) ELSE 0 END AS DECIMAL(38,6)) AS credit FROM x)
SELECT policy_id, coverage_no, CAST(ape AS DECIMAL(38,6)) AS ape, credit FROM aa
