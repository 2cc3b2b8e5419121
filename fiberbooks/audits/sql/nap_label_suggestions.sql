-- The built-in edit distance counts bytes, so one edit is spelled out in characters.
WITH known AS (
    SELECT DISTINCT etiqueta, upper(regexp_replace(etiqueta, '[. \t\r\n]', '', 'g')) AS meant
    FROM dispositivos
    WHERE tipo_id = 3 AND etiqueta IS NOT NULL
), unknown_labels AS (
    SELECT DISTINCT nap, upper(regexp_replace(nap, '[. \t\r\n]', '', 'g')) AS typed
    FROM (${listed_naps})
    WHERE nap NOT IN (SELECT etiqueta FROM known)
), matches AS (
    SELECT nap, etiqueta, (typed <> meant)::INT AS distance
    FROM unknown_labels JOIN known ON typed <> '' AND meant <> '' AND levenshtein(typed, meant) <= 4
    WHERE list_bool_or([
        left(typed, i) = left(meant, i) AND (
            substr(typed, i + 2) IN (substr(meant, i + 2), substr(meant, i + 1)) OR substr(typed, i + 1) = substr(meant, i + 2)
        )
        FOR i IN range(length(typed) + 1)
    ])
)
SELECT nap, first(etiqueta ORDER BY distance, etiqueta) AS suggestion, min(distance) AS edits, count(etiqueta) AS candidates
FROM unknown_labels LEFT JOIN matches USING (nap)
GROUP BY nap
