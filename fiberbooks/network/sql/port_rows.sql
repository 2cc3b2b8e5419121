SELECT id::VARCHAR AS id, nap, bocas, max(ocupacion) AS ocupacion, precinto, cliente AS codigo_cliente
FROM (${port_inventory})
WHERE id IS NOT NULL
GROUP BY ALL
