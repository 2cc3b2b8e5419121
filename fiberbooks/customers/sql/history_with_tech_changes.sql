-- The history with the technology changes of the tenant in `run`.
WITH winners AS (
    SELECT t.* FROM (${latest_ticket}) t JOIN run USING (tenant)
    JOIN (${numbered_customers}) c ON c.tenant = t.tenant AND c.code = t.codigo_cliente
)
SELECT h.* REPLACE (
    if(w.tenant IS NULL, h.cambio_tecnologia, true) AS cambio_tecnologia,
    if(w.tenant IS NULL, h.fecha_cambio_tec, w.fecha_cambio_tec) AS fecha_cambio_tec
)
FROM stored_history h LEFT JOIN winners w ON w.codigo_cliente::VARCHAR = h.codigo_cliente
