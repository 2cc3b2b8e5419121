WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY tenant ORDER BY fecha) AS run_no FROM stored_history
), statuses AS (
    SELECT tenant, codigo_cliente, inicio_contrato, fecha, run_no, max(cont_estado) AS cont_estado
    FROM numbered
    WHERE inicio_contrato IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT
        *,
        lag(run_no) OVER runs IS DISTINCT FROM run_no - 1 OR lag(cont_estado) OVER runs IS DISTINCT FROM cont_estado AS opens
    FROM statuses
    WINDOW runs AS (PARTITION BY tenant, codigo_cliente, inicio_contrato ORDER BY fecha)
), spans AS (
    SELECT *, max(fecha) FILTER (opens) OVER (PARTITION BY tenant, codigo_cliente, inicio_contrato ORDER BY fecha) AS first_run
    FROM marked
)
SELECT tenant, codigo_cliente, inicio_contrato, first_run, max(fecha) AS last_run, cont_estado, count(*) AS runs
FROM spans
GROUP BY ALL
