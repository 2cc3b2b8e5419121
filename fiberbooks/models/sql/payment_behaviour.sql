-- The accounts that are segmented, and their two measures.
SELECT
    tenant,
    customer_id,
    least(1, greatest(0, sum(signed) FILTER (kind = 'payment') / sum(signed) FILTER (kind = 'bill'))) AS paid_share,
    least(1, count(DISTINCT month) FILTER (kind = 'payment') / count(DISTINCT month) FILTER (kind = 'bill')) AS regularity
FROM (SELECT *, month(entry_date) AS month FROM (${ledger_effects}))
WHERE year(entry_date) = 2023 AND customer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY tenant, customer_id
HAVING sum(signed) FILTER (kind = 'bill') > 0
