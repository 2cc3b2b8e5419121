SELECT tenant, nap, count(*) AS ports, string_agg(codigo_cliente, ', ' ORDER BY codigo_cliente) AS codes
FROM (${coded_ports})
WHERE all_digits AND tenant IS NOT NULL AND nap IS NOT NULL
GROUP BY ALL
