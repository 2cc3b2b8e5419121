WITH per_nap AS (
    SELECT card_id, max(bocas) AS bocas, max(ocupacion) AS ocupacion FROM stored_ports WHERE nap IS NOT NULL GROUP BY card_id, nap
), sizes AS (
    SELECT card_id, sum(bocas) AS all_bocas, sum(ocupacion) AS all_ocupacion FROM per_nap GROUP BY card_id
)
SELECT
    card_id, count(*) AS ports, count(DISTINCT nap) AS naps,
    coalesce(max(all_bocas), 0)::BIGINT AS capacity,
    coalesce(max(all_ocupacion), 0)::BIGINT AS occupied,
    occupied / nullif(capacity, 0) AS take_up,
    count(DISTINCT codigo_cliente) FILTER (all_digits AND tenant = 'main') AS main_customers,
    count(DISTINCT codigo_cliente) FILTER (all_digits AND tenant = 'bwa') AS bwa_customers,
    count(*) FILTER (empresa IS NOT NULL AND fecha_baja IS NULL) AS wholesale_ports
FROM (${coded_ports}) LEFT JOIN sizes USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY card_id
