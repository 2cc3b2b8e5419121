SELECT
    tenant, codigo_cliente, fecha, lag(fecha) OVER runs AS previous_fecha, paid, billed,
    (paid - lag(paid) OVER runs)::DECIMAL(18, 2) AS paid_delta,
    (billed - lag(billed) OVER runs)::DECIMAL(18, 2) AS billed_delta
FROM (${customer_runs})
WINDOW runs AS (PARTITION BY tenant, codigo_cliente ORDER BY fecha)
