SELECT tenant, code, fecha_inicio, pagado, facturado
FROM (SELECT DISTINCT tenant, code, fecha_inicio FROM (${rows_since}))
JOIN (${paid_since}) USING (tenant, code)
JOIN (${billed_since}) USING (tenant, code)
