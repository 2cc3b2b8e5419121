WITH listed AS (${port_rows})
SELECT * FROM stored_ports WHERE id NOT IN (SELECT id FROM listed)
UNION ALL BY NAME
SELECT l.* REPLACE (if(p.id IS NULL, l.bocas, p.bocas) AS bocas), p.empresa, p.fecha_alta, p.fecha_baja, p.card_id
FROM listed l LEFT JOIN stored_ports p ON p.id = l.id
