SELECT DISTINCT t.tenant, a.code, t.fecha_cambio_tec AS fecha_cierre, m.logged_at
FROM (${resolved_tickets}) t
JOIN billing_customer a ON a.tenant = t.tenant AND a.code = t.codigo_cliente
JOIN (${fiber_log_events}) m ON m.tenant = a.tenant AND m.customer_id = a.customer_id
WHERE m.logged_at BETWEEN t.fecha_cambio_tec - INTERVAL 336 HOUR AND t.fecha_cambio_tec + INTERVAL 336 HOUR
