SELECT requested_for, fecha, compra, venta, CASE WHEN fecha IS NULL THEN last_reason END AS reason
FROM (
    SELECT requested_for, first(reason ORDER BY fetched_at DESC, reason DESC) AS last_reason
    FROM (${parsed_responses})
    GROUP BY ALL
)
LEFT JOIN (${valid_answers}) USING (requested_for)
