SELECT payment_id, policy_id, client_id, amount, paid_on, loaded_on,
  lower(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method,
  CASE WHEN amount < 0 THEN 1 ELSE 0 END AS is_reversal,
  CAST(loaded_on - paid_on AS INTEGER) AS load_lag_days
FROM (SELECT DISTINCT ON (payment_id) * FROM premium_payments)
