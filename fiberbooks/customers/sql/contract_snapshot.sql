SELECT
    DATE '2024-01-28' AS fecha, tenant, code::VARCHAR AS codigo_cliente, from_date AS inicio_contrato,
    total_payed AS monto_abonado, total_credit AS monto_facturado, status AS cont_estado, fin_contrato,
    category_name AS cus_categoria
FROM billing_customer
JOIN (${numbered_customers}) USING (tenant, code)
LEFT JOIN (${contract_terms}) USING (tenant, customer_id)
LEFT JOIN (${category_assignments}) USING (tenant, customer_id)
