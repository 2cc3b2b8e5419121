WITH billing_ledger AS (SELECT * FROM billing_ledger WHERE entry_date <= DATE '2024-01-28')
SELECT
    tenant, customer_id,
    sum(open_amount)::DECIMAL(18, 2) AS owed,
    coalesce(sum(open_amount) FILTER (age <= 30), 0)::DECIMAL(18, 2) AS days_0_30,
    coalesce(sum(open_amount) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(18, 2) AS days_31_60,
    coalesce(sum(open_amount) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(18, 2) AS days_61_90,
    coalesce(sum(open_amount) FILTER (age > 90), 0)::DECIMAL(18, 2) AS days_over_90,
    min(entry_date) AS oldest_open
FROM (SELECT *, DATE '2024-01-28' - entry_date AS age FROM (${bill_settlement_dates}) WHERE open_amount > 0)
GROUP BY tenant, customer_id
