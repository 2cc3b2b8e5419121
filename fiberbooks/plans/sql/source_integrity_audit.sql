WITH codes AS (SELECT DISTINCT tenant, code AS codigo_cliente, true AS known FROM billing_customer), verdicts AS (
    SELECT 'port_device' AS check_name, d.id IS NULL AS fails
    FROM dispositivos_bocas p LEFT JOIN dispositivos d ON d.id = p.dispositivo_id
    UNION ALL
    SELECT 'reservation_port', p.id IS NULL FROM registros r LEFT JOIN dispositivos_bocas p ON p.id = r.external_connector_id
    UNION ALL
    SELECT 'contract_account', a.tenant IS NULL FROM billing_contract LEFT JOIN billing_customer a USING (tenant, customer_id)
    UNION ALL
    SELECT 'ledger_account', a.tenant IS NULL FROM billing_ledger LEFT JOIN billing_customer a USING (tenant, customer_id)
    UNION ALL
    SELECT 'log_account', a.tenant IS NULL FROM customer_log LEFT JOIN billing_customer a USING (tenant, customer_id)
    UNION ALL
    SELECT 'ticket_account', known IS NULL FROM helpdesk_ticket LEFT JOIN codes USING (tenant, codigo_cliente)
    UNION ALL
    SELECT 'port_code', NOT regexp_full_match(codigo_cliente, '[0-9]+') FROM dispositivos_bocas
    UNION ALL
    SELECT 'shared_label', count(etiqueta) OVER (PARTITION BY etiqueta) > 1 FROM dispositivos
    UNION ALL
    SELECT 'shared_code', count(code) OVER (PARTITION BY tenant, code) > 1 FROM billing_customer
), checks AS (
    SELECT unnest([
        'port_device', 'reservation_port', 'contract_account', 'ledger_account', 'log_account', 'ticket_account',
        'port_code', 'shared_label', 'shared_code'
    ]) AS check_name
)
SELECT check_name, count(verdicts.check_name) AS checked, count(*) FILTER (fails) AS failed
FROM checks LEFT JOIN verdicts USING (check_name)
GROUP BY check_name
