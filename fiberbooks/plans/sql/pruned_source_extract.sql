WITH stored_ports AS (${sync_ports}) FROM (
    WITH codes AS (
        SELECT code FROM (${coded_ports})
    ), port_ids AS (
        ${numeric_port_ids}
    ), accounts AS (
        SELECT tenant, customer_id, code FROM billing_customer WHERE code IN (FROM codes)
    ), extracted(source_table, tenant, lookup_key) AS (
        SELECT 'billing_customer', tenant, code FROM accounts
        UNION ALL
        SELECT 'billing_contract', tenant, code FROM billing_contract JOIN accounts USING (tenant, customer_id)
        UNION ALL
        SELECT 'billing_ledger', tenant, code
        FROM billing_ledger JOIN accounts USING (tenant, customer_id)
        WHERE entry_date IS NOT NULL
        UNION ALL
        SELECT 'customer_log', tenant, code FROM (${fiber_log_events}) JOIN accounts USING (tenant, customer_id)
        UNION ALL
        SELECT 'helpdesk_ticket', tenant, codigo_cliente FROM (${resolved_tickets}) WHERE codigo_cliente IN (FROM codes)
        UNION ALL
        SELECT 'registros', NULL, id
        FROM registros
        WHERE upper(estado) = 'INSTALADA' AND (external_connector_id IN (FROM port_ids) OR item_id IN (FROM port_ids))
    )
    SELECT source_table, tenant, lookup_key, count(*) AS extracted FROM extracted GROUP BY ALL
)
