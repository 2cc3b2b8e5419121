WITH owners AS (
    SELECT tenant, codigo_cliente, min(card_id) AS card_id FROM (${coded_ports}) WHERE card_id IS NOT NULL GROUP BY ALL
)
SELECT
    card_id, fecha, count(*) AS customers,
    count(*) FILTER (state = 'active') AS active_customers,
    count(*) FILTER (changed) AS tech_changed,
    coalesce(sum(paid), 0)::DECIMAL(18, 2) AS paid,
    coalesce(sum(billed), 0)::DECIMAL(18, 2) AS billed
FROM (${customer_runs}) JOIN owners USING (tenant, codigo_cliente)
GROUP BY card_id, fecha
