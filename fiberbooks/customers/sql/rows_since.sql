WITH starts AS (${earliest_starts})
SELECT tenant, code, fecha_inicio, kind, entry_id, bill_type_id, entry_date, amount
FROM starts JOIN billing_customer USING (code) JOIN billing_ledger USING (tenant, customer_id)
WHERE entry_date >= fecha_inicio
