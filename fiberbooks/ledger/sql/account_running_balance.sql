SELECT
    tenant, kind, entry_id, customer_id, entry_date,
    row_number() OVER statement AS line_no,
    coalesce(effect, 0)::DECIMAL(18, 2) AS effect,
    coalesce(sum(effect) OVER statement, 0)::DECIMAL(18, 2) AS balance
FROM (${ledger_effects})
WHERE customer_id IS NOT NULL AND entry_date IS NOT NULL
WINDOW statement AS (PARTITION BY tenant, customer_id ORDER BY entry_date, kind = 'payment', entry_id)
