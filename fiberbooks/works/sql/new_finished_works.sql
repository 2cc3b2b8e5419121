WITH finished AS (SELECT exported_on, card_id, len(usable) > 0 AS described FROM (${finished_exports}))
SELECT *
FROM finished f
WHERE NOT EXISTS (SELECT 1 FROM finished e WHERE e.card_id = f.card_id AND e.described AND e.exported_on < f.exported_on)
