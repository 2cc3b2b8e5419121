SELECT tenant, code, row_number() OVER (PARTITION BY tenant ORDER BY code) AS line_no, fecha_alta
FROM (${activation_dates}) SEMI JOIN (${pending_activation}) USING (tenant, code)
