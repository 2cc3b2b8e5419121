SELECT try_cast(codigo_cliente AS BIGINT) AS code, min(fecha_inicio) AS fecha_inicio
FROM (${effective_starts})
WHERE regexp_full_match(codigo_cliente, '[0-9]+')
GROUP BY ALL
