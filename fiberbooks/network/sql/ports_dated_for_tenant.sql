-- The port table after the activation step of the tenant in `run`.
SELECT p.* REPLACE (if(o.code IS NULL, p.fecha_alta, o.fecha_alta) AS fecha_alta)
FROM stored_ports p
LEFT JOIN (SELECT * FROM (${pending_activation_preview}) JOIN run USING (tenant)) o ON o.code::VARCHAR = p.codigo_cliente
