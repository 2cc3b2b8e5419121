WITH works AS (
    SELECT id::VARCHAR AS card_id, exported_on, properties
    FROM (${parsed_exports})
    WHERE is_root AND stage = 'OBRAS FINALIZADAS'
    QUALIFY exported_on = max(exported_on) OVER (PARTITION BY id)
), compared AS (
    SELECT
        card_id, attribute, exported_on, p.prop_label,
        lower(p.prop_type) <> 'separator' AS usable,
        lower(p.prop_label) = label AS exact,
        translate(lower(p.prop_label), 'áéíóú :', 'aeiou') = translate(label, 'áéíóú :', 'aeiou') AS near,
        CASE attribute
            WHEN 'tipo_obra' THEN coalesce(p.selection_label, p.value_text)
            WHEN 'posteo' THEN p.value_boolean::INT::VARCHAR
            WHEN 'fecha_presupuesto' THEN p.value_date::VARCHAR
            WHEN 'valor_presupuesto' THEN p.value_number::VARCHAR
            ELSE p.value_text
        END AS value
    FROM (SELECT card_id, exported_on, unnest(if(len(properties) > 0, properties, [NULL])) AS p FROM works),
        (${property_labels})
), counted AS (
    SELECT
        card_id, attribute, exported_on,
        count(DISTINCT value) FILTER (usable AND exact) AS distinct_values,
        max(value) FILTER (usable AND exact) AS chosen_value,
        min(prop_label) FILTER (usable AND near AND NOT exact) AS near_label,
        bool_or(usable AND exact) AS usable,
        bool_or(exact) AS labelled
    FROM compared
    GROUP BY card_id, attribute, exported_on
)
SELECT
    card_id, attribute, exported_on,
    CASE
        WHEN distinct_values > 1 THEN 'conflict'
        WHEN distinct_values = 1 THEN 'ok'
        WHEN near_label IS NOT NULL THEN 'mislabelled'
        WHEN usable THEN 'no_value'
        WHEN labelled THEN 'unusable_type'
        ELSE 'absent'
    END AS finding,
    distinct_values, chosen_value, near_label
FROM counted
