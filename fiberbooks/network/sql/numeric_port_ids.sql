SELECT DISTINCT try_cast(id AS BIGINT) AS port_id
FROM stored_ports
WHERE regexp_full_match(id, '[0-9]+') AND port_id IS NOT NULL
