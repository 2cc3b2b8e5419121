-- One row per account and category id, null too.
SELECT
    tenant, customer_id, c.customer_category_id,
    max(c.category_name) AS category_name, max(c.date_updated) AS date_updated
FROM (SELECT tenant, customer_id, unnest(categories) AS c FROM billing_customer)
WHERE c IS DISTINCT FROM NULL
GROUP BY ALL
