SELECT client_id, CAST(sum(amount) AS DECIMAL(28,2)) AS paid, count(*) AS payments
FROM (SELECT DISTINCT ON (payment_id) * FROM premium_payments)
WHERE client_id IS NOT NULL AND loaded_on BETWEEN CAST({as_of} - INTERVAL 12 MONTH AS DATE) + 1 AND {as_of} GROUP BY client_id
