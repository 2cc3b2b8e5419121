WITH customers AS (
    SELECT tenant, code, card_id, fecha_alta
    FROM (${coded_ports})
    WHERE card_id IS NOT NULL AND fecha_alta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, code ORDER BY fecha_alta, card_id) = 1
), payments AS (
    SELECT card_id, entry_date, usd, sum(usd) OVER (PARTITION BY card_id ORDER BY entry_date) AS so_far
    FROM customers JOIN billing_customer USING (tenant, code) JOIN (${ledger_in_dollars}) USING (tenant, customer_id)
    WHERE kind = 'payment' AND entry_date >= fecha_alta AND usd IS NOT NULL
)
SELECT
    card_id, budget_usd, coalesce(sum(usd), 0)::DECIMAL(18, 2) AS paid_usd,
    min(entry_date) FILTER (so_far >= budget_usd) AS payback_on
FROM (SELECT card_id, valor_presupuesto::DECIMAL(18, 2) AS budget_usd FROM (${latest_descriptions}))
LEFT JOIN payments USING (card_id)
GROUP BY card_id, budget_usd
