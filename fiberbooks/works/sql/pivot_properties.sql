SELECT
    card_id,
    task_name AS nombre_obra,
    max(coalesce(p.selection_label, p.value_text)) FILTER (lower(p.prop_label) = 'tipo de obra') AS tipo_obra,
    max(p.value_text) FILTER (lower(p.prop_label) = 'coordenadas') AS geo,
    NULL::VARCHAR AS cantidad,
    max(p.value_boolean::INT::VARCHAR) FILTER (lower(p.prop_label) = 'permisos ok') AS posteo,
    max(p.value_date::VARCHAR) FILTER (lower(p.prop_label) = 'fecha solicitud cotización') AS fecha_presupuesto,
    max(p.value_number::VARCHAR) FILTER (lower(p.prop_label) = 'cotización obra usd:') AS valor_presupuesto,
    max(p.value_text) FILTER (lower(p.prop_label) = 'nomenclatura naps') AS naps,
    NULL::VARCHAR AS solicitado_por,
    exported_on
FROM (SELECT exported_on, card_id, task_name, unnest(usable) AS p FROM (${finished_exports}))
GROUP BY card_id, task_name, exported_on
