-- The accounts that the churn model scores, and what became of them.
WITH lives AS (
    SELECT
        tenant, customer_id,
        count(*) FILTER (from_date <= '2023-07-28' AND coalesce(fin_contrato > '2023-07-28', true)) AS at_cutoff,
        count(*) FILTER (from_date <= '2024-01-28' AND coalesce(fin_contrato > '2024-01-28', true)) AS at_run
    FROM (${contract_terms})
    GROUP BY ALL
)
SELECT tenant, customer_id, at_run = 0 AS churned
FROM billing_customer JOIN lives USING (tenant, customer_id)
WHERE at_cutoff > 0
