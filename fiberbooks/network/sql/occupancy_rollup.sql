WITH work_naps AS (
    SELECT n.*, d.tipo_obra, year(d.fecha_presupuesto::DATE)::INT AS quote_year
    FROM (${work_occupancy_job}) n LEFT JOIN (${latest_descriptions}) d USING (card_id)
)
SELECT
    CASE grouping(tipo_obra, quote_year) WHEN 0 THEN 'type_year' WHEN 1 THEN 'type' ELSE 'all' END AS total_level,
    tipo_obra, quote_year, count(DISTINCT card_id) AS works, count(*) AS naps,
    count(*) FILTER (ocupacion IS NULL) AS unknown_naps,
    count(*) FILTER (bocas > 0 AND ocupacion >= bocas) AS full_naps,
    coalesce(sum(bocas), 0)::BIGINT AS capacity,
    coalesce(sum(ocupacion), 0)::BIGINT AS occupied,
    occupied / nullif(capacity, 0) AS take_up
FROM work_naps
GROUP BY ROLLUP (tipo_obra, quote_year)
