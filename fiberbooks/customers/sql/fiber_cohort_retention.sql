WITH members AS (
    SELECT tenant, customer_id, date_trunc('month', max(logged_at))::DATE AS cohort
    FROM (${fiber_log_events}) JOIN billing_customer USING (tenant, customer_id)
    GROUP BY tenant, customer_id
), checks AS (
    SELECT *, last_day(unnest(generate_series(cohort, DATE '2024-01-01', INTERVAL 1 MONTH))) AS check_day FROM members
), held AS (
    SELECT c.*, bool_or(t.from_date <= check_day AND (t.fin_contrato IS NULL OR t.fin_contrato >= check_day)) AS holds
    FROM checks c LEFT JOIN (${contract_terms}) t USING (tenant, customer_id)
    WHERE check_day <= DATE '2024-01-28'
    GROUP BY ALL
)
SELECT
    tenant, cohort, date_diff('month', cohort, check_day)::INT AS age_months,
    count(*) AS accounts, count(*) FILTER (holds) AS retained, retained / accounts AS retention
FROM held
GROUP BY tenant, cohort, check_day
