SELECT card_id AS list_id, card_id, 'Obras Finalizadas' AS list_name, task_name AS card_name
FROM (${finished_works})
QUALIFY exported_on = min(exported_on) OVER (PARTITION BY card_id)
