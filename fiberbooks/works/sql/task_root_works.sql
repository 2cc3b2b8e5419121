-- Walks down from every task at which a chain ends; tasks never reached hang on a cycle.
WITH RECURSIVE tasks AS (
    SELECT id, parent_id, is_root FROM (${parsed_exports}) WHERE exported_on = (SELECT max(exported_on) FROM task_exports)
), reached AS (
    SELECT id, CASE WHEN is_root THEN id END AS root_id, 0 AS depth
    FROM tasks
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM tasks)
    UNION ALL
    SELECT t.id, r.root_id, r.depth + 1 FROM tasks t JOIN reached r ON t.parent_id = r.id
)
SELECT
    t.id,
    CASE WHEN r.id IS NULL THEN 'cycle' WHEN r.root_id IS NULL THEN 'broken' ELSE 'rooted' END AS outcome,
    r.root_id,
    CASE WHEN r.root_id IS NOT NULL THEN r.depth END AS depth
FROM tasks t LEFT JOIN reached r ON t.id = r.id
