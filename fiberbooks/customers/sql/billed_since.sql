WITH billing_ledger AS (${rows_since})
SELECT tenant, code, count(*) AS bills, sum(effect)::DECIMAL(18, 2) AS facturado
FROM (${ledger_effects})
WHERE kind = 'bill'
GROUP BY ALL
