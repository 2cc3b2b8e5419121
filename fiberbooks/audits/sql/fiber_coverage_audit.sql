WITH moved AS (
    SELECT tenant, customer_id, code, max(logged_at)::DATE AS moved_on
    FROM billing_customer JOIN (${fiber_log_events}) USING (tenant, customer_id)
    GROUP BY ALL
), carriers AS (
    SELECT code, tenant, true AS is_stored FROM (${coded_ports})
    UNION ALL
    SELECT code, tenant, false FROM (${coded_inventory})
)
SELECT
    m.*,
    CASE
        WHEN EXISTS (FROM carriers c WHERE c.code = m.code AND c.tenant = m.tenant AND is_stored) THEN 'followed'
        WHEN EXISTS (FROM carriers c WHERE c.code = m.code AND c.tenant = m.tenant) THEN 'not_loaded'
        WHEN EXISTS (FROM carriers c WHERE c.code = m.code AND c.tenant IS NULL) THEN 'unsealed'
        WHEN EXISTS (FROM carriers c WHERE c.code = m.code) THEN 'other_tenant'
        ELSE 'no_port'
    END AS finding,
    (
        SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2)
        FROM billing_ledger e
        WHERE e.tenant = m.tenant AND e.customer_id = m.customer_id AND kind = 'payment' AND entry_date >= m.moved_on
    ) AS paid
FROM moved m
