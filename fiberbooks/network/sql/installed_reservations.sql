WITH known AS (${numeric_port_ids})
SELECT
    external_connector_id, fecha_desde,
    unnest(CASE WHEN len(fechas_baja) > 0 THEN fechas_baja ELSE [NULL] END) AS fecha_baja, empresa
FROM registros
WHERE upper(estado) = 'INSTALADA' AND (external_connector_id IN (FROM known) OR item_id IN (FROM known))
