SELECT tenant, kind, entry_id, lag(entry_id) OVER twins AS previous_entry_id, customer_id, entry_date, amount
FROM billing_ledger
WHERE customer_id IS NOT NULL AND entry_date IS NOT NULL AND amount IS NOT NULL
WINDOW twins AS (PARTITION BY tenant, kind, customer_id, entry_date, amount, bill_type_id ORDER BY recorded_at, entry_id)
QUALIFY recorded_at <= lag(recorded_at) OVER twins + INTERVAL 15 MINUTE
