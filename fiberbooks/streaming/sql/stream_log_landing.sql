SELECT
    tenant, date_trunc('month', logged_at)::DATE AS month_start, count(*) AS log_rows,
    count(DISTINCT customer_id) AS accounts, max(logged_at) AS last_logged
FROM (SELECT DISTINCT * FROM customer_log)
WHERE customer_id IS NOT NULL AND logged_at IS NOT NULL
GROUP BY ALL
