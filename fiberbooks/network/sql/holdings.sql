-- The spells in which a registration holds a port; a null end is open.
SELECT id, empresa, external_connector_id AS port_id, fecha_desde AS since, list_max(fechas_baja) AS until
FROM registros
WHERE upper(estado) = 'INSTALADA' AND external_connector_id IS NOT NULL AND fecha_desde IS NOT NULL
