SELECT id, record_name, stage_name
FROM (${parsed_exports})
WHERE is_root AND exported_on = (SELECT max(exported_on) FROM task_exports)
ORDER BY id
LIMIT 3
