WITH stored_ports AS (WITH run AS (SELECT 'main' AS tenant) FROM (${ports_dated_for_tenant}))
FROM (WITH run AS (SELECT 'bwa' AS tenant) FROM (${ports_dated_for_tenant}))
