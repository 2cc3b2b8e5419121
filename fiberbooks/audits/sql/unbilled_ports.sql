WITH last_bills AS (
    SELECT tenant, code, max(entry_date) AS last_bill_on
    FROM billing_customer JOIN billing_ledger USING (tenant, customer_id)
    WHERE kind = 'bill' AND coalesce(bill_type_id, 0) NOT IN (4, 8, 11, 15, 17) AND entry_date <= DATE '2024-01-28'
    GROUP BY ALL
), billable AS (
    SELECT DISTINCT tenant, code
    FROM billing_customer JOIN billing_contract USING (tenant, customer_id)
    WHERE lower(status) = 'active' AND from_date < DATE '2023-10-31'
)
SELECT id AS port_id, tenant, code, last_bill_on
FROM (${coded_inventory}) JOIN billable USING (tenant, code) LEFT JOIN last_bills USING (tenant, code)
WHERE upper(estado) = 'OCUPADO' AND (last_bill_on IS NULL OR last_bill_on < DATE '2023-10-31')
