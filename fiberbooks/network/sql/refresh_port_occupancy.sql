SELECT p.* REPLACE (
    if(t.nap IS NULL, p.bocas, t.bocas) AS bocas,
    if(t.nap IS NULL, p.ocupacion, t.ocupacion) AS ocupacion
)
FROM stored_ports p
LEFT JOIN (SELECT nap, max(bocas) AS bocas, max(ocupacion) AS ocupacion FROM (${port_inventory}) GROUP BY nap) t
    ON t.nap = p.nap
