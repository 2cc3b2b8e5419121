WITH bills AS (
    SELECT * FROM (${ledger_effects}) WHERE kind = 'bill' AND amount > 0 AND signed > 0
), medians AS (
    SELECT tenant, customer_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount
    FROM bills
    GROUP BY tenant, customer_id
    HAVING count(*) >= 5
)
SELECT tenant, entry_id, customer_id, amount, usual_amount
FROM bills JOIN medians USING (tenant, customer_id)
WHERE amount > 10 * usual_amount
