WITH known AS (
    SELECT map(list(strip_accents(label)), list(label)) AS labels FROM (${property_labels})
), respelled AS (
    SELECT t.* REPLACE ([
        struct_update(p, prop_label := labels[strip_accents(lower(p.prop_label))], prop_type := strip_accents(p.prop_type))
        FOR p IN properties
    ] AS properties)
    FROM task_exports t, known
)
FROM (WITH task_exports AS (FROM respelled) FROM (${sync_descriptions}))
