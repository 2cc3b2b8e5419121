SELECT
    p.id AS port_id, d.etiqueta AS nap, tenant, code, max(fin_contrato) AS ended_on,
    (DATE '2024-01-28' - ended_on)::INT AS idle_days
FROM (${coded_inventory}) p
JOIN billing_customer USING (tenant, code)
JOIN (${contract_terms}) USING (tenant, customer_id)
LEFT JOIN dispositivos d ON d.id = p.dispositivo_id
WHERE upper(p.estado) IN ('OCUPADO', 'RESERVADO')
GROUP BY p.id, d.etiqueta, tenant, code
HAVING bool_and(coalesce(fin_contrato < DATE '2024-01-28', false))
