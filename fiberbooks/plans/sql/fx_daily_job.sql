SELECT fecha, compra, venta FROM (${valid_answers}) WHERE requested_for = DATE '2024-01-27'
