WITH openings AS (
    SELECT DISTINCT tenant, codigo_cliente, fecha_apertura AS opened
    FROM helpdesk_ticket
    WHERE codigo_cliente IS NOT NULL AND fecha_apertura IS NOT NULL
), marked AS (
    SELECT *, opened >= lag(opened) OVER (PARTITION BY tenant, codigo_cliente ORDER BY opened) + INTERVAL 168 HOUR AS after_gap
    FROM openings
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY tenant, codigo_cliente ORDER BY opened) AS episode FROM marked
)
SELECT tenant, codigo_cliente, min(opened) AS first_opened, max(opened) AS last_opened, count(*) AS tickets
FROM numbered
GROUP BY tenant, codigo_cliente, episode
HAVING tickets > 1
