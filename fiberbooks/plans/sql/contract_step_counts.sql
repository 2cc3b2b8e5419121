-- What each step submits and touches for the tenant in `run`.
WITH appended AS (${history_with_snapshot}), ticketed AS (
    SELECT c.code::VARCHAR
    FROM (${latest_ticket}) t JOIN run USING (tenant)
    JOIN (${numbered_customers}) c ON c.tenant = t.tenant AND c.code = t.codigo_cliente
), totalled AS (
    WITH stored_history AS (FROM appended) SELECT code::VARCHAR FROM (${account_totals}) JOIN run USING (tenant)
)
SELECT
    'snapshot' AS step,
    (SELECT count(*) FROM (${contract_snapshot}) JOIN run USING (tenant)) AS rows_submitted,
    (SELECT count(*) FROM stored_history JOIN run USING (tenant) WHERE fecha = DATE '2024-01-28') AS rows_touched
UNION ALL
SELECT 'tech_change', (SELECT count(*) FROM ticketed), (SELECT count(*) FROM appended WHERE codigo_cliente IN (FROM ticketed))
UNION ALL
SELECT
    'amounts',
    (SELECT count(*) FROM totalled),
    (SELECT count(*) FROM appended WHERE fecha = DATE '2024-01-28' AND codigo_cliente IN (FROM totalled))
