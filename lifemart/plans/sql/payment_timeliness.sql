WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), sch AS (SELECT policy_id, yif AS years_in_force, least(yif, term_years) AS years_paid,
          term_years - least(yif, term_years) AS years_left,
          CASE WHEN pay_mode IN (1, 3, 6, 12) AND paid_to IS NOT NULL THEN CAST(paid_to - to_months(pay_mode) AS DATE) END AS due_prev_1,
          CASE WHEN pay_mode IN (1, 3, 6, 12) AND paid_to IS NOT NULL THEN CAST(paid_to - to_months(2 * pay_mode) AS DATE) END AS due_prev_2
        FROM (SELECT *, CAST(floor(({as_of} - effective_on) / 365.25) AS INTEGER) AS yif FROM cur WHERE effective_on <= {as_of})),
p AS (SELECT c.policy_id, c.owner_id, s.due_prev_1 AS due FROM cur c JOIN sch s ON s.policy_id = c.policy_id
      WHERE c.status IN ('1','2','3','5','7') AND c.effective_on <= {as_of}),
pay AS (SELECT DISTINCT ON (payment_id) * FROM premium_payments),
m AS (SELECT p.policy_id, min(pay.paid_on) AS paid FROM p JOIN pay ON pay.policy_id = p.policy_id AND pay.loaded_on <= {as_of}
        AND pay.paid_on BETWEEN CAST(p.due - INTERVAL 2 MONTH AS DATE) AND CAST(p.due + INTERVAL 2 MONTH AS DATE)
      GROUP BY p.policy_id),
r AS (SELECT p.policy_id, p.owner_id, CAST(m.paid - p.due AS INTEGER) AS days FROM p LEFT JOIN m ON m.policy_id = p.policy_id),
b AS (SELECT *, CASE WHEN days IS NULL THEN 'none' WHEN days < -30 THEN 'early_over_30' WHEN days < 0 THEN 'early_1_30'
        WHEN days = 0 THEN 'on_time' WHEN days <= 30 THEN 'late_1_30' ELSE 'late_over_30' END AS band FROM r)
SELECT policy_id, owner_id, days, band,
  max(CASE WHEN band IN ('late_1_30', 'late_over_30') THEN 1 ELSE 0 END) OVER (PARTITION BY owner_id) AS owner_ever_late FROM b
