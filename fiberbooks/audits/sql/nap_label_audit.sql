WITH access_points AS (SELECT etiqueta FROM dispositivos WHERE tipo_id = 3), counted AS (
    SELECT
        card_id, nap, count(*) OVER (PARTITION BY nap) AS works,
        (SELECT count(*) FROM access_points WHERE etiqueta = nap) AS devices
    FROM (${listed_naps})
)
SELECT
    *,
    CASE
        WHEN devices > 1 THEN 'ambiguous'
        WHEN devices = 1 AND contains(nap, '.') THEN 'dotted'
        WHEN devices = 1 THEN 'ok'
        WHEN nap IN (SELECT etiqueta FROM dispositivos) THEN 'wrong_type'
        WHEN nullif(replace(nap, '.', ''), '') IN (FROM access_points) THEN 'extra_dots'
        ELSE 'unknown'
    END AS finding
FROM counted
