SELECT exported_on, card_id, task_name FROM (${finished_exports})
