WITH held AS (
    SELECT DISTINCT day::DATE AS closing_day, empresa, port_id
    FROM (${holdings})
    JOIN generate_series(DATE '2020-12-28', DATE '2024-01-28', INTERVAL 1 MONTH) days(day)
        ON since <= day AND (until IS NULL OR day < until)
)
SELECT h.closing_day, h.empresa, count(*) AS ports, count(*) FILTER (earlier.port_id IS NULL) AS new_ports
FROM held h
LEFT JOIN held earlier
    ON earlier.port_id = h.port_id
    AND earlier.empresa IS NOT DISTINCT FROM h.empresa
    AND earlier.closing_day = h.closing_day - INTERVAL 1 MONTH
WHERE h.closing_day >= DATE '2021-01-28'
GROUP BY ALL
