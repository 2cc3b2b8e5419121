WITH run AS (FROM (${tenants_with_customers}) WHERE tenant = 'bwa') FROM (${history_after_contract_run})
