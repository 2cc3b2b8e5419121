SELECT DISTINCT codigo_cliente, greatest(fecha_alta, inicio_contrato) AS fecha_inicio
FROM (SELECT DISTINCT codigo_cliente, fecha_alta FROM stored_ports)
LEFT JOIN (SELECT DISTINCT codigo_cliente, inicio_contrato FROM stored_history) USING (codigo_cliente)
WHERE codigo_cliente <> ''
