SELECT tenant, code, max(logged_at)::DATE AS fecha_alta
FROM (${fiber_log_events}) JOIN billing_customer USING (tenant, customer_id)
WHERE code IS NOT NULL
GROUP BY ALL
