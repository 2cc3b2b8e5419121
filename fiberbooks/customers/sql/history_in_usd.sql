-- Dividing whole numbers keeps the rounding exact.
WITH quoted AS (
    SELECT r.*, q.fecha AS quote_date, q.venta, (q.venta::DECIMAL(38, 4) * 10000)::HUGEINT AS price
    FROM (${customer_runs}) r
    ASOF LEFT JOIN (SELECT * FROM (${fx_backfill}) WHERE venta > 0) q ON r.fecha > q.fecha
)
SELECT
    tenant, codigo_cliente, fecha, quote_date, venta,
    (sign(paid) * ((abs(paid * 100)::HUGEINT * 20000 + price) // (2 * price)) * 0.01)::DECIMAL(18, 2) AS paid_usd,
    (sign(billed) * ((abs(billed * 100)::HUGEINT * 20000 + price) // (2 * price)) * 0.01)::DECIMAL(18, 2) AS billed_usd
FROM quoted
