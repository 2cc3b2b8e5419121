WITH spells AS (${holdings})
SELECT
    a.port_id, a.id AS id_a, b.id AS id_b,
    min(greatest(a.since, b.since)) AS first_shared,
    bool_or(a.until IS NULL AND b.until IS NULL) AS open_ended
FROM spells a JOIN spells b ON a.port_id = b.port_id AND a.id < b.id
WHERE greatest(a.since, b.since) < coalesce(least(a.until, b.until), DATE 'infinity')
GROUP BY ALL
