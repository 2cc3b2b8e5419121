WITH stored_ports AS MATERIALIZED (${rollout_job}) FROM (
    WITH active AS (
        ${tenants_with_customers}
    ), after_main AS MATERIALIZED (
        ${contract_job_main}
    ), by_main AS (
        WITH run AS (FROM active WHERE tenant = 'main') FROM (${contract_run_totals})
    ), by_bwa AS (
        WITH stored_history AS (FROM after_main), run AS (FROM active WHERE tenant = 'bwa') FROM (${contract_run_totals})
    ), customers AS (
        WITH stored_history AS (FROM after_main)
        SELECT
            tenant, codigo_cliente, count(*) AS history_rows,
            max(monto_abonado) AS monto_abonado, max(monto_facturado) AS monto_facturado
        FROM (${contract_job_bwa})
        WHERE fecha = DATE '2024-01-28'
        GROUP BY ALL
    )
    SELECT
        tenant, codigo_cliente, history_rows,
        CASE
            WHEN by_bwa.fecha_inicio IS NOT NULL THEN if(tenant = 'bwa', 'own_ledger', 'other_ledger')
            WHEN tenant = 'bwa' AND active.tenant IS NOT NULL THEN 'cached_balance'
            WHEN by_main.fecha_inicio IS NOT NULL THEN if(tenant = 'main', 'own_ledger', 'other_ledger')
            WHEN active.tenant IS NOT NULL THEN 'cached_balance'
            ELSE 'stored'
        END AS origin,
        CASE WHEN origin LIKE '%ledger' THEN coalesce(by_bwa.fecha_inicio, by_main.fecha_inicio) END AS fecha_inicio,
        monto_abonado, monto_facturado
    FROM customers
    LEFT JOIN active USING (tenant)
    LEFT JOIN by_main USING (codigo_cliente)
    LEFT JOIN by_bwa USING (codigo_cliente)
)
