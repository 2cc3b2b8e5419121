-- Each attribute of a description, and the label of the property that fills it, in lower case.
FROM (VALUES
    ('tipo_obra', 'tipo de obra'),
    ('geo', 'coordenadas'),
    ('posteo', 'permisos ok'),
    ('fecha_presupuesto', 'fecha solicitud cotización'),
    ('valor_presupuesto', 'cotización obra usd:'),
    ('naps', 'nomenclatura naps')
) labels(attribute, label)
