WITH capacities AS (
    SELECT etiqueta AS nap, max(cant_bocas) AS bocas FROM dispositivos WHERE tipo_id = 3 AND etiqueta <> '' GROUP BY ALL
), totals AS (
    SELECT nap, c.bocas, coalesce(max(o.ocupacion), 0) AS ocupacion
    FROM capacities c LEFT JOIN (${nap_occupancy}) o USING (nap)
    GROUP BY ALL
)
SELECT card_id, nap, ocupacion, bocas FROM (${register_work_naps}) LEFT JOIN totals USING (nap)
