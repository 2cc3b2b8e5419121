SELECT fecha, compra, venta, fetched_at
FROM (${valid_quotes})
QUALIFY row_number() OVER (PARTITION BY fecha ORDER BY fetched_at DESC, venta DESC, compra DESC) = 1
