WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < CAST({as_of} + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1),
p AS (SELECT * FROM cur WHERE status IN ('1','2','3','5') AND pay_mode IN (1,3,6,12) AND modal_premium > 0
  AND plan_id NOT IN (SELECT plan_id FROM plans WHERE single_premium)),
d AS (SELECT policy_id, modal_premium AS due_amount, expiry_on, CAST(effective_on + to_months(CAST(n * pay_mode AS INTEGER)) AS DATE) AS due_on FROM p, range(600) t(n)),
i AS (SELECT policy_id, due_on, due_amount, sum(due_amount) OVER (PARTITION BY policy_id ORDER BY due_on) AS needed
  FROM d WHERE due_on BETWEEN DATE '2024-01-01' AND {as_of} AND due_on < expiry_on),
r AS (SELECT policy_id, paid_on, sum(amount) AS amount FROM (SELECT DISTINCT ON (payment_id) * FROM premium_payments)
  WHERE paid_on BETWEEN DATE '2024-01-01' AND {as_of} AND loaded_on <= {as_of} GROUP BY policy_id, paid_on),
h AS (SELECT policy_id, paid_on, sum(amount) OVER (PARTITION BY policy_id ORDER BY paid_on) AS held FROM r),
b AS (SELECT policy_id, sum(amount) AS balance FROM r GROUP BY policy_id),
-- The last day on which receipts fell short; an instalment is settled on the next day with receipts.
f AS (SELECT i.policy_id, i.due_on, max(h.paid_on) FILTER (h.held < i.needed) AS short_on FROM i JOIN h ON h.policy_id = i.policy_id GROUP BY i.policy_id, i.due_on),
s AS (SELECT f.policy_id, f.due_on, min(h.paid_on) AS settled_on FROM f JOIN h ON h.policy_id = f.policy_id AND (f.short_on IS NULL OR h.paid_on > f.short_on) GROUP BY f.policy_id, f.due_on)
SELECT i.policy_id, i.due_on, i.due_amount,
  CAST(greatest(0, least(i.due_amount, coalesce(b.balance, 0) - i.needed + i.due_amount)) AS DECIMAL(38,2)) AS paid_amount,
  s.settled_on, CAST(date_diff('day', i.due_on, s.settled_on) AS INTEGER) AS days_late
FROM i LEFT JOIN b ON b.policy_id = i.policy_id LEFT JOIN s ON s.policy_id = i.policy_id AND s.due_on = i.due_on
