WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), sch AS (SELECT policy_id, yif AS years_in_force, least(yif, term_years) AS years_paid,
          term_years - least(yif, term_years) AS years_left,
          CASE WHEN pay_mode IN (1, 3, 6, 12) AND paid_to IS NOT NULL THEN CAST(paid_to - to_months(pay_mode) AS DATE) END AS due_prev_1,
          CASE WHEN pay_mode IN (1, 3, 6, 12) AND paid_to IS NOT NULL THEN CAST(paid_to - to_months(2 * pay_mode) AS DATE) END AS due_prev_2
        FROM (SELECT *, CAST(floor(({as_of} - effective_on) / 365.25) AS INTEGER) AS yif FROM cur WHERE effective_on <= {as_of}))
SELECT * FROM sch
