SELECT
    nap, max(bocas) AS capacity, coalesce(max(ocupacion), 0) AS occupied,
    count(*) FILTER (fecha_alta BETWEEN DATE '2023-08-02' AND DATE '2024-01-28') AS recent,
    CASE WHEN occupied >= capacity THEN 0 WHEN recent > 0 THEN ((capacity - occupied) * 180 + recent - 1) // recent END
        AS days_to_full
FROM stored_ports
WHERE nap IS NOT NULL
GROUP BY nap
HAVING capacity > 0
