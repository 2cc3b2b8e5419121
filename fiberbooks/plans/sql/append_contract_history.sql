WITH run AS (FROM (${tenants_with_customers}) WHERE tenant = 'main') FROM (${history_with_snapshot})
