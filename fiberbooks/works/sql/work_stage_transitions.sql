WITH moves AS (
    SELECT
        exported_on,
        lag(coalesce(stage, '(none)'), 1, '(new)') OVER (PARTITION BY id ORDER BY exported_on) AS from_stage,
        coalesce(stage, '(none)') AS to_stage
    FROM (${parsed_exports})
    WHERE is_root
)
SELECT exported_on, from_stage, to_stage, count(*) AS works FROM moves GROUP BY ALL
