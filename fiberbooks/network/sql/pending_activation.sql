SELECT DISTINCT tenant, codigo_cliente, code
FROM (${coded_ports})
WHERE fecha_alta IS NULL AND tenant IS NOT NULL AND all_digits
