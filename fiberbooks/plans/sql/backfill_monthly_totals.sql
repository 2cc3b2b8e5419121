WITH closings AS (
    SELECT unnest(generate_series(DATE '2021-01-28', DATE '2024-01-28', INTERVAL 1 MONTH))::DATE AS fecha
), entries AS MATERIALIZED (
    SELECT tenant, code, kind, signed, recorded_at
    FROM (${earliest_starts}) JOIN billing_customer USING (code) JOIN (${ledger_effects}) USING (tenant, customer_id)
    WHERE entry_date >= fecha_inicio
)
SELECT
    fecha, tenant, code,
    coalesce(sum(signed) FILTER (kind = 'payment'), 0)::DECIMAL(18, 2) AS monto_abonado,
    (sum(signed) FILTER (kind = 'bill'))::DECIMAL(18, 2) AS monto_facturado
FROM closings JOIN entries ON recorded_at::DATE <= fecha
GROUP BY fecha, tenant, code
HAVING count(DISTINCT kind) = 2
