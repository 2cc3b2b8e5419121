WITH stored AS (
    SELECT id, CASE WHEN all_digits THEN codigo_cliente END AS old_code FROM (${coded_ports})
), present AS (
    SELECT id::VARCHAR AS id, dispositivo_id, CASE WHEN all_digits THEN codigo_cliente END AS new_code FROM (${coded_inventory})
), tracked AS (
    SELECT id FROM dispositivos WHERE tipo_id = 3 AND etiqueta IN (SELECT nap FROM stored_ports)
), compared AS (
    SELECT
        coalesce(s.id, p.id) AS id,
        CASE
            WHEN p.id IS NULL THEN 'removed'
            WHEN s.id IS NULL THEN CASE WHEN dispositivo_id IN (FROM tracked) THEN 'added' END
            WHEN old_code IS NULL AND new_code IS NOT NULL THEN 'connected'
            WHEN old_code IS NOT NULL AND new_code IS NULL THEN 'disconnected'
            WHEN old_code <> new_code THEN 'reassigned'
        END AS change_kind,
        old_code,
        new_code
    FROM stored s FULL JOIN present p ON s.id = p.id
)
SELECT * FROM compared WHERE change_kind IS NOT NULL
