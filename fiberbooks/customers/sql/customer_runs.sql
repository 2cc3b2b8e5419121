-- One row per customer and run date of the history.
SELECT
    tenant, codigo_cliente, fecha, max(monto_abonado) AS paid, max(monto_facturado) AS billed,
    CASE WHEN bool_or(cont_estado ILIKE 'active') THEN 'active' WHEN bool_or(cont_estado ILIKE '%low%') THEN 'low'
        ELSE 'other' END AS state,
    bool_or(cambio_tecnologia) AS changed
FROM stored_history
GROUP BY tenant, codigo_cliente, fecha
