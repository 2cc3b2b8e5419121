WITH wanted AS (
    SELECT id AS device, etiqueta AS nap, cant_bocas AS bocas
    FROM dispositivos
    WHERE tipo_id = 3 AND etiqueta IN (SELECT nap FROM (${listed_naps}))
)
SELECT
    wanted.nap, wanted.bocas, coalesce(pool.ocupacion, 0) AS ocupacion, port.id,
    CASE WHEN regexp_full_match(port.codigo_cliente, '[0-9]+') THEN port.codigo_cliente END AS cliente, port.precinto
FROM wanted
LEFT JOIN (${nap_occupancy}) pool USING (nap)
LEFT JOIN dispositivos_bocas port ON port.dispositivo_id = wanted.device
