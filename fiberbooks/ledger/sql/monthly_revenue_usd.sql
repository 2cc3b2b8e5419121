SELECT
    tenant, date_trunc('month', entry_date)::DATE AS month_start,
    coalesce(sum(signed) FILTER (kind = 'bill'), 0)::DECIMAL(18, 2) AS billed,
    coalesce(sum(signed) FILTER (kind = 'payment'), 0)::DECIMAL(18, 2) AS paid,
    coalesce(sum(usd) FILTER (kind = 'bill'), 0)::DECIMAL(18, 2) AS billed_usd,
    coalesce(sum(usd) FILTER (kind = 'payment'), 0)::DECIMAL(18, 2) AS paid_usd,
    count(*) FILTER (usd IS NULL) AS unconverted
FROM (${ledger_in_dollars})
GROUP BY tenant, month_start
