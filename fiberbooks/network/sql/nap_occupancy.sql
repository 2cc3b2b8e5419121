SELECT
    d.etiqueta AS nap, d.cant_bocas AS bocas, count(*) AS ports,
    count(*) FILTER (upper(b.estado) IN ('RESERVADO', 'OCUPADO')) AS ocupacion
FROM dispositivos d JOIN dispositivos_bocas b ON b.dispositivo_id = d.id
WHERE d.etiqueta IS NOT NULL AND b.estado IS NOT NULL
GROUP BY ALL
