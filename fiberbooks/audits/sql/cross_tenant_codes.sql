WITH shared AS (
    SELECT code, code::VARCHAR AS text FROM billing_customer GROUP BY code HAVING count(DISTINCT tenant) = 2
)
SELECT
    s.code,
    count(*) FILTER (p.tenant = 'main') AS main_ports,
    count(*) FILTER (p.tenant = 'bwa') AS bwa_ports,
    count(*) FILTER (p.tenant IS NULL) AS unsealed_ports,
    (SELECT count(*) FROM stored_history h WHERE h.codigo_cliente = s.text AND h.tenant = 'main') AS main_history,
    (SELECT count(*) FROM stored_history h WHERE h.codigo_cliente = s.text AND h.tenant = 'bwa') AS bwa_history
FROM shared s JOIN (${coded_ports}) p ON p.codigo_cliente = s.text
GROUP BY s.code, s.text
