-- Ledger rows with their signed amount in dollars. Dividing whole numbers keeps the rounding exact.
WITH prices AS (SELECT fecha, (venta::DECIMAL(38, 4) * 10000)::HUGEINT AS price FROM (${fx_backfill}) WHERE venta > 0)
SELECT e.*, sign(signed) * ((abs(signed * 100)::HUGEINT * 20000 + price) // (2 * price)) * 0.01 AS usd
FROM (${ledger_effects}) e ASOF LEFT JOIN prices ON e.entry_date >= prices.fecha
WHERE entry_date IS NOT NULL AND amount IS NOT NULL
