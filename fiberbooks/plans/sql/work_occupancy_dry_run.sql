SELECT coalesce(pool.ocupacion, 0) AS ocupacion, d.cant_bocas AS bocas, d.etiqueta AS nap
FROM dispositivos d
LEFT JOIN (${nap_occupancy}) pool ON pool.nap = d.etiqueta
LEFT JOIN dispositivos_bocas port ON port.dispositivo_id = d.id
WHERE d.tipo_id = 3 AND d.etiqueta <> '' AND d.etiqueta IN (SELECT nap FROM (${register_work_naps}))
