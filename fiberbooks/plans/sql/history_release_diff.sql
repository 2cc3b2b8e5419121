WITH customers AS (
    WITH stored_ports AS (${rollout_job}) FROM (${numbered_customers})
), winners AS (
    SELECT t.codigo_cliente::VARCHAR AS codigo_cliente, t.fecha_cambio_tec
    FROM (${latest_ticket}) t JOIN customers c ON c.tenant = t.tenant AND c.code = t.codigo_cliente
    QUALIFY row_number() OVER (PARTITION BY t.codigo_cliente ORDER BY t.tenant = 'bwa' DESC) = 1
)
SELECT
    h.* RENAME (cambio_tecnologia AS old_cambio_tecnologia, fecha_cambio_tec AS old_fecha_cambio_tec),
    true AS new_cambio_tecnologia,
    w.fecha_cambio_tec AS new_fecha_cambio_tec
FROM stored_history h JOIN winners w ON w.codigo_cliente = h.codigo_cliente
WHERE fecha < DATE '2024-01-28'
    AND (h.cambio_tecnologia IS NOT true OR h.fecha_cambio_tec IS DISTINCT FROM w.fecha_cambio_tec)
