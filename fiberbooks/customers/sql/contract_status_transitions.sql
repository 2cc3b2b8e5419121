WITH states AS (${customer_runs}), grid AS (
    SELECT tenant, codigo_cliente, fecha, coalesce(state, 'absent') AS to_state
    FROM (SELECT DISTINCT tenant, codigo_cliente FROM states)
    JOIN (SELECT DISTINCT tenant, fecha FROM states) USING (tenant)
    LEFT JOIN states USING (tenant, codigo_cliente, fecha)
), moves AS (
    SELECT *, lag(to_state) OVER (PARTITION BY tenant, codigo_cliente ORDER BY fecha) AS from_state FROM grid
)
SELECT tenant, fecha, from_state, to_state, count(*) AS customers
FROM moves
WHERE from_state IS NOT NULL AND NOT (from_state = 'absent' AND to_state = 'absent')
GROUP BY ALL
