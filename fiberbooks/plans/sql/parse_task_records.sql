SELECT id, exported_on, verdict, record_name, is_root, parent_id, stage_id, stage_name FROM (${parsed_exports})
