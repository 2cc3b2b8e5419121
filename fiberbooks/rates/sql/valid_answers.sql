SELECT requested_for, fecha, compra, venta
FROM (${valid_quotes})
QUALIFY row_number() OVER (PARTITION BY requested_for ORDER BY fetched_at DESC, venta DESC, compra DESC, fecha DESC) = 1
