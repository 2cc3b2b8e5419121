SELECT DISTINCT tenant, codigo_cliente, code FROM (${coded_ports}) WHERE tenant IS NOT NULL AND all_digits
