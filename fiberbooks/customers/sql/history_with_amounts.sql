-- The history with the run date's amounts from the ledger of the tenant in `run`.
WITH totals AS (SELECT *, DATE '2024-01-28' AS fecha FROM (${account_totals}) JOIN run USING (tenant))
SELECT h.* REPLACE (
    if(t.code IS NULL, h.monto_abonado, t.pagado) AS monto_abonado,
    if(t.code IS NULL, h.monto_facturado, t.facturado) AS monto_facturado
)
FROM stored_history h LEFT JOIN totals t ON t.code::VARCHAR = h.codigo_cliente AND t.fecha = h.fecha
