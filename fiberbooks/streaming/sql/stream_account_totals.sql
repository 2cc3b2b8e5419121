SELECT
    tenant, code, fecha_alta, count(*) AS entries,
    coalesce(sum(signed) FILTER (kind = 'payment'), 0)::DECIMAL(18, 2) AS pagado,
    (sum(signed) FILTER (kind = 'bill'))::DECIMAL(18, 2) AS facturado
FROM (SELECT tenant, code, min(fecha_alta) AS fecha_alta FROM (${coded_ports}) GROUP BY ALL)
JOIN billing_customer USING (tenant, code)
JOIN (${ledger_effects}) USING (tenant, customer_id)
WHERE entry_date >= fecha_alta
GROUP BY tenant, code, fecha_alta
