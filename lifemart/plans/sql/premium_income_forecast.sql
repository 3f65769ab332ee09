WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < {as_of} + 1) WHERE rn = 1),
s AS (SELECT model, entity_id, score FROM (SELECT *, row_number() OVER (PARTITION BY model, entity_id ORDER BY scored_at DESC) AS rn
        FROM model_scores ms WHERE period = (SELECT max(period) FROM model_scores x WHERE x.model = ms.model AND x.period <= {as_of})) WHERE rn = 1),
q AS (SELECT entity_id, coalesce(max(score) FILTER (WHERE model = 'lapse'), max(score) FILTER (WHERE model = 'early_lapse')) AS p
      FROM s WHERE model IN ('lapse', 'early_lapse') GROUP BY entity_id),
d AS (SELECT c.policy_id, c.channel_code, c.modal_premium, c.expiry_on, coalesce(q.p, 0) AS p,
        CAST(c.paid_to + to_months(CAST(i.k * c.pay_mode AS INTEGER)) AS DATE) AS due_on
      FROM cur c LEFT JOIN q ON q.entity_id = c.policy_id, range(0, 400) i(k)
      WHERE c.effective_on <= {as_of} AND c.status IN ('1','2','3','5') AND c.pay_mode IN (1, 3, 6, 12)
        AND c.plan_id NOT IN (SELECT plan_id FROM plans WHERE single_premium))
SELECT last_day(due_on) AS month_end, channel_code, count(DISTINCT policy_id) AS policies, count(*) AS premiums,
  CAST(sum(modal_premium) AS DECIMAL(38,2)) AS due_amount, CAST(sum(modal_premium * (1 - p)) AS DECIMAL(38,6)) AS expected_amount
FROM d WHERE due_on > {as_of} AND due_on <= CAST({as_of} + INTERVAL 12 MONTH AS DATE) AND due_on < expiry_on GROUP BY 1, 2
