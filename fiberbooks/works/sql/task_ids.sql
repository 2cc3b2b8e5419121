SELECT DISTINCT id::VARCHAR AS card_id FROM task_exports
