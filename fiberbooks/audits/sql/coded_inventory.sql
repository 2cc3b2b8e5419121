-- Inventory ports with the tenant of their seal and their code as a number.
WITH stored_ports AS (FROM dispositivos_bocas) FROM (${coded_ports})
