SELECT *
FROM (${resolved_tickets})
WHERE codigo_cliente IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, codigo_cliente ORDER BY fecha_cambio_tec DESC NULLS FIRST) = 1
