WITH activations AS (
    SELECT card_id, CASE WHEN fecha_alta <= DATE '2024-01-28' THEN date_trunc('month', fecha_alta) END AS month
    FROM stored_ports
), months AS (
    SELECT card_id, min(month) AS first, unnest(generate_series(min(month), DATE '2024-01-01', INTERVAL 1 MONTH)) AS shown
    FROM activations
    GROUP BY card_id
)
SELECT
    card_id, shown::DATE AS month_start, date_diff('month', first, shown)::INT AS age_months,
    count(*) FILTER (month = shown) AS activated,
    count(*) FILTER (month <= shown) AS cumulative,
    cumulative / count(*) AS share
FROM months JOIN activations USING (card_id)
GROUP BY card_id, first, shown
