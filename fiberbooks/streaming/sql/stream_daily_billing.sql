SELECT
    tenant,
    entry_date,
    count(*) FILTER (kind = 'bill' AND NOT late) AS bills,
    coalesce(sum(signed) FILTER (kind = 'bill' AND NOT late), 0)::DECIMAL(18, 2) AS billed,
    count(*) FILTER (kind = 'payment' AND NOT late) AS payments,
    coalesce(sum(signed) FILTER (kind = 'payment' AND NOT late), 0)::DECIMAL(18, 2) AS paid,
    count(*) FILTER (late) AS late_entries
FROM (SELECT *, recorded_at::DATE - entry_date > 30 AS late FROM (${ledger_effects}))
WHERE entry_date IS NOT NULL
GROUP BY tenant, entry_date
