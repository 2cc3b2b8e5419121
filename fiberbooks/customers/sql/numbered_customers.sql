SELECT DISTINCT tenant, code FROM (${coded_ports}) WHERE tenant IS NOT NULL AND code IS NOT NULL
