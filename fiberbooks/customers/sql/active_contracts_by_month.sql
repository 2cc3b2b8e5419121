SELECT
    tenant, month::DATE AS month_start,
    count(*) FILTER (from_date < month AND (fin_contrato IS NULL OR fin_contrato >= month)) AS opening,
    count(*) FILTER (date_trunc('month', from_date) = month) AS started,
    count(*) FILTER (date_trunc('month', fin_contrato) = month) AS ended,
    opening + started - ended AS closing,
    ended / nullif(opening, 0) AS churn_rate
FROM (
    SELECT *, unnest(generate_series(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS month
    FROM (${contract_terms})
    WHERE from_date IS NOT NULL AND (fin_contrato IS NULL OR fin_contrato >= from_date)
)
GROUP BY tenant, month
