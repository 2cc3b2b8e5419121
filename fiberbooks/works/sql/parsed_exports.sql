-- Each distinct export row with the typed fields of its payload.
WITH objects AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM task_exports
), fields AS (
    SELECT
        * EXCLUDE (doc),
        CASE WHEN payload IS NULL THEN 'missing' WHEN doc IS NULL THEN 'malformed' ELSE 'ok' END AS verdict,
        CASE WHEN json_type(doc, '$$.name') = 'VARCHAR' THEN doc ->> '$$.name' END AS record_name,
        CASE WHEN doc IS NOT NULL THEN coalesce((doc -> '$$.parent_id')::VARCHAR = 'false', false) END AS is_root,
        CASE WHEN json_type(doc, '$$.parent_id[0]') LIKE '%BIGINT' THEN try_cast(doc ->> '$$.parent_id[0]' AS BIGINT) END
            AS parent_id,
        CASE WHEN json_type(doc, '$$.stage_id[0]') LIKE '%BIGINT' THEN try_cast(doc ->> '$$.stage_id[0]' AS BIGINT) END
            AS stage_id,
        CASE WHEN json_type(doc, '$$.stage_id[1]') = 'VARCHAR' THEN doc ->> '$$.stage_id[1]' END AS stage_name
    FROM objects
)
SELECT *, upper(trim(stage_name, e' \t\r\n\f')) AS stage FROM fields
