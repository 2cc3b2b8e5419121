SELECT
    CASE WHEN customer_id IS NULL OR entry_date IS NULL THEN 'quarantine' ELSE 'landed' END AS destination,
    tenant,
    kind,
    date_trunc('month', CASE WHEN destination = 'landed' THEN entry_date ELSE recorded_at END)::DATE AS month_start,
    count(*) AS entries,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_sum
FROM billing_ledger
GROUP BY ALL
