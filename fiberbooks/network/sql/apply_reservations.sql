WITH winners AS (
    SELECT external_connector_id::VARCHAR AS id, *
    FROM (${installed_reservations})
    QUALIFY row_number() OVER (
        PARTITION BY external_connector_id
        ORDER BY fecha_desde DESC NULLS LAST, fecha_baja DESC NULLS LAST, empresa DESC NULLS LAST
    ) = 1
)
SELECT p.* REPLACE (
    if(w.id IS NULL, p.empresa, w.empresa) AS empresa,
    if(w.id IS NULL, p.fecha_alta, w.fecha_desde) AS fecha_alta,
    if(w.id IS NULL, p.fecha_baja, w.fecha_baja) AS fecha_baja
)
FROM stored_ports p LEFT JOIN winners w ON w.id = p.id AND regexp_full_match(w.id, '[0-9]+')
