-- Stored ports with the tenant of their seal and their code as a number.
SELECT
    *,
    CASE WHEN precinto ILIKE '%BWA%' THEN 'bwa' WHEN precinto IS NOT NULL THEN 'main' END AS tenant,
    regexp_full_match(codigo_cliente, '[0-9]+') AS all_digits,
    CASE WHEN all_digits THEN try_cast(codigo_cliente AS BIGINT) END AS code
FROM stored_ports
