-- The accounts whose payments are forecast, and what they paid in the last known month and the forecast one.
SELECT
    tenant,
    customer_id,
    coalesce(sum(amount) FILTER (kind = 'payment' AND known AND month = '2023-11'), 0)::DECIMAL(18, 2) AS previous_paid,
    coalesce(sum(amount) FILTER (kind = 'payment' AND month = '2023-12'), 0)::DECIMAL(18, 2) AS actual_paid
FROM (
    SELECT *, strftime(entry_date, '%Y-%m') AS month, greatest(entry_date, recorded_at) < DATE '2023-12-01' AS known
    FROM billing_ledger
    WHERE customer_id IS NOT NULL AND entry_date IS NOT NULL AND amount IS NOT NULL
)
GROUP BY tenant, customer_id
HAVING bool_or(kind = 'bill' AND known AND month >= '2023-09')
