-- The history with the snapshot of the tenant in `run`.
SELECT *
FROM stored_history
WHERE NOT (fecha = DATE '2024-01-28' AND tenant IN (SELECT tenant FROM run))
UNION ALL BY NAME
SELECT * FROM (${contract_snapshot}) JOIN run USING (tenant)
