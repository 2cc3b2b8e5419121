SELECT 'main' AS tenant, *
FROM (WITH run AS (FROM (${tenants_with_customers}) WHERE tenant = 'main') FROM (${contract_step_counts}))
UNION ALL
SELECT 'bwa', *
FROM (WITH run AS (FROM (${tenants_with_customers}) WHERE tenant = 'bwa') FROM (${contract_step_counts}))
