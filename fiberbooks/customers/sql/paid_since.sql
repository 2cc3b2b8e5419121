SELECT tenant, code, count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS pagado
FROM (${rows_since})
WHERE kind = 'payment'
GROUP BY ALL
