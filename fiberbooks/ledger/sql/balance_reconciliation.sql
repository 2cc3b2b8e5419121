SELECT
    tenant, customer_id,
    (total_credit - total_payed)::DECIMAL(18, 2) AS cached_owed,
    coalesce(sum(effect), 0)::DECIMAL(18, 2) AS ledger_owed,
    (cached_owed - ledger_owed)::DECIMAL(18, 2) AS gap
FROM billing_customer LEFT JOIN (${ledger_effects}) USING (tenant, customer_id)
GROUP BY tenant, customer_id, total_credit, total_payed
HAVING gap IS DISTINCT FROM 0
