WITH debtors AS (
    SELECT card_id, tenant, code, sum(effect)::DECIMAL(18, 2) AS owed
    FROM (SELECT DISTINCT card_id, tenant, code FROM (${coded_ports}) WHERE card_id IS NOT NULL)
    JOIN billing_customer USING (tenant, code)
    JOIN (${ledger_effects}) USING (tenant, customer_id)
    WHERE entry_date <= DATE '2024-01-28'
    GROUP BY ALL
)
SELECT card_id, row_number() OVER (PARTITION BY card_id ORDER BY owed DESC, tenant, code)::INT AS debt_rank, tenant, code, owed
FROM debtors
WHERE owed > 0
QUALIFY debt_rank <= 5
