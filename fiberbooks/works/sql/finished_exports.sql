-- The export rows of finished works, with their usable properties.
SELECT
    exported_on, id::VARCHAR AS card_id, task_name,
    coalesce([p FOR p IN properties IF lower(p.prop_type) <> 'separator'], []) AS usable
FROM (${parsed_exports})
WHERE is_root AND stage = 'OBRAS FINALIZADAS'
