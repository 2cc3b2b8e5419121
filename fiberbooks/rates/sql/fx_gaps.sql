WITH quoted AS (
    SELECT fecha AS quote_date, venta FROM (${fx_backfill}) WHERE venta > 0
), calendar AS (
    SELECT unnest(generate_series(min(known), max(known), INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT quote_date AS known FROM quoted
        UNION SELECT requested_for FROM fx_records
        UNION SELECT entry_date FROM billing_ledger
    )
), gaps AS (
    SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days, quote_date, venta
    FROM calendar ASOF LEFT JOIN quoted ON day >= quote_date
    WHERE day IS DISTINCT FROM quote_date
    GROUP BY quote_date, venta
)
SELECT
    gaps.*,
    count(amount) AS entries,
    coalesce(sum(signed) FILTER (kind = 'bill'), 0)::DECIMAL(18, 2) AS billed,
    coalesce(sum(signed) FILTER (kind = 'payment'), 0)::DECIMAL(18, 2) AS paid,
    if(venta IS NULL, NULL, coalesce(sum(usd) FILTER (kind = 'bill'), 0))::DECIMAL(18, 2) AS billed_usd,
    if(venta IS NULL, NULL, coalesce(sum(usd) FILTER (kind = 'payment'), 0))::DECIMAL(18, 2) AS paid_usd
FROM gaps LEFT JOIN (${ledger_in_dollars}) ON entry_date BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end, gap_days, quote_date, venta
