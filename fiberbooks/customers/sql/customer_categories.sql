SELECT
    *,
    row_number() OVER (PARTITION BY tenant, customer_id ORDER BY date_updated DESC NULLS LAST, customer_category_id DESC) = 1
        AS is_current
FROM (${category_assignments})
WHERE customer_category_id IS NOT NULL
