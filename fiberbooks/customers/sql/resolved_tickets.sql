SELECT tenant, codigo_cliente, fecha_cierre AS fecha_cambio_tec
FROM helpdesk_ticket
WHERE categoria_id = 137 AND estado = 'cerrado (resuelto)'
