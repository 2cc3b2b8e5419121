-- The totals that the contract run of the tenant in `run` writes, from the starts that it sees after its snapshot.
WITH stored_history AS (${history_with_snapshot})
SELECT code::VARCHAR AS codigo_cliente, fecha_inicio FROM (${account_totals}) JOIN run USING (tenant)
