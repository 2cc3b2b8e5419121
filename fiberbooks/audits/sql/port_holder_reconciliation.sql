WITH leases AS (
    SELECT external_connector_id AS port_id, empresa
    FROM registros
    WHERE upper(estado) = 'INSTALADA' AND external_connector_id IS NOT NULL AND fecha_desde <= DATE '2024-01-28'
        AND coalesce(list_max(fechas_baja) > DATE '2024-01-28', true)
    QUALIFY row_number() OVER (PARTITION BY external_connector_id ORDER BY fecha_desde DESC, empresa DESC NULLS LAST) = 1
), ports AS (
    SELECT
        b.id, d.etiqueta,
        coalesce(upper(b.estado) IN ('RESERVADO', 'OCUPADO'), false) AS in_use,
        coalesce(regexp_full_match(b.codigo_cliente, '[0-9]+'), false) AS retail
    FROM dispositivos_bocas b LEFT JOIN dispositivos d ON d.id = b.dispositivo_id
)
SELECT
    l.port_id, p.etiqueta AS nap,
    CASE WHEN p.id IS NULL THEN 'unknown_port' WHEN NOT in_use THEN 'not_in_use' ELSE 'also_retail' END AS finding,
    l.empresa
FROM leases l LEFT JOIN ports p ON p.id = l.port_id
WHERE p.id IS NULL OR NOT in_use OR retail
UNION ALL
SELECT id, etiqueta, if(id IN (SELECT external_connector_id FROM registros), 'no_current_lease', 'no_holder'), NULL
FROM ports
WHERE in_use AND NOT retail AND id NOT IN (SELECT port_id FROM leases)
