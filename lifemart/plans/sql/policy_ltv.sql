WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies) WHERE rn = 1), cv AS (SELECT DISTINCT ON (policy_id, coverage_no) * FROM coverages),
b AS (SELECT c.policy_id, c.coverage_no, c.kind, c.plan_id, c.premium, c.effective_on, p.channel_code, p.pay_mode, a.location
      FROM cv c JOIN cur p ON p.policy_id = c.policy_id LEFT JOIN agents a ON a.agent_id = p.writer_id
      WHERE p.effective_on <= {as_of}),
m AS (SELECT b.*,
        CASE WHEN location IS NULL THEN
          CASE channel_code WHEN 'BK' THEN 'margin_bank' WHEN 'AF' THEN 'margin_affinity' WHEN 'AG' THEN 'margin_agency'
            WHEN '*' THEN 'margin_agency' WHEN 'DM' THEN 'margin_direct' WHEN 'FX' THEN 'fixed' ELSE 'margin_other' END
        ELSE CASE WHEN channel_code = '*' THEN 'margin_agency' WHEN location LIKE 'BA%' THEN 'margin_partner_a'
          WHEN location LIKE 'BB%' THEN 'margin_partner_b' ELSE 'margin_other' END END AS margin_column,
        CAST(year(CAST(effective_on - INTERVAL 6 MONTH AS DATE)) AS VARCHAR) || ' Q' || CAST(quarter(CAST(effective_on - INTERVAL 6 MONTH AS DATE)) AS VARCHAR) AS q
      FROM b),
h AS (SELECT plan_id, quarter, max(margin_agency) AS margin_agency, max(margin_agency_affinity) AS margin_agency_affinity, max(margin_direct) AS margin_direct, max(margin_affinity) AS margin_affinity, max(margin_other) AS margin_other, max(margin_bank) AS margin_bank, max(margin_partner_a) AS margin_partner_a, max(margin_partner_b) AS margin_partner_b FROM margin_history GROUP BY plan_id, quarter),
n0 AS (SELECT m.policy_id, m.coverage_no, m.kind, m.margin_column, CAST(CASE m.margin_column WHEN 'fixed' THEN -1.25 WHEN 'margin_agency' THEN coalesce(pl.margin_agency, h.margin_agency) WHEN 'margin_agency_affinity' THEN coalesce(pl.margin_agency_affinity, h.margin_agency_affinity) WHEN 'margin_direct' THEN coalesce(pl.margin_direct, h.margin_direct) WHEN 'margin_affinity' THEN coalesce(pl.margin_affinity, h.margin_affinity) WHEN 'margin_other' THEN coalesce(pl.margin_other, h.margin_other) WHEN 'margin_bank' THEN coalesce(pl.margin_bank, h.margin_bank) WHEN 'margin_partner_a' THEN coalesce(pl.margin_partner_a, h.margin_partner_a) WHEN 'margin_partner_b' THEN coalesce(pl.margin_partner_b, h.margin_partner_b) END AS DECIMAL(6,4)) AS margin, m.premium, m.pay_mode
       FROM m LEFT JOIN plans pl ON pl.plan_id = m.plan_id LEFT JOIN h ON h.plan_id = m.plan_id AND h.quarter = m.q),
n AS (SELECT policy_id, coverage_no, kind, margin_column, margin,
        CAST(premium AS DOUBLE) * CAST(margin AS DOUBLE) / 23.145 AS nbv,
        CASE WHEN pay_mode IS NULL OR pay_mode = 0 THEN NULL ELSE CAST(premium AS DOUBLE) * 12 / pay_mode END AS ape
      FROM n0), sch AS (SELECT policy_id, yif AS years_in_force, least(yif, term_years) AS years_paid,
          term_years - least(yif, term_years) AS years_left,
          CASE WHEN pay_mode IN (1, 3, 6, 12) AND paid_to IS NOT NULL THEN CAST(paid_to - to_months(pay_mode) AS DATE) END AS due_prev_1,
          CASE WHEN pay_mode IN (1, 3, 6, 12) AND paid_to IS NOT NULL THEN CAST(paid_to - to_months(2 * pay_mode) AS DATE) END AS due_prev_2
        FROM (SELECT *, CAST(floor(({as_of} - effective_on) / 365.25) AS INTEGER) AS yif FROM cur WHERE effective_on <= {as_of})),
agg AS (SELECT policy_id, sum(ape) AS ape, sum(ape) FILTER (WHERE kind = 'R') AS rider_ape,
          count(*) FILTER (WHERE kind = 'R') AS riders, sum(nbv) AS ltv FROM n GROUP BY policy_id),
ltv AS (SELECT a.policy_id, a.ape, a.rider_ape, a.riders, CASE WHEN a.ape <> 0 THEN a.ltv / a.ape END AS margin, a.ltv,
          CASE WHEN p.term_years <> 0 THEN a.ltv * s.years_paid / p.term_years END AS earned
        FROM agg a LEFT JOIN sch s ON s.policy_id = a.policy_id LEFT JOIN cur p ON p.policy_id = a.policy_id)
SELECT policy_id, ape, rider_ape, riders, margin, ltv, earned, ltv - earned AS future FROM ltv
