SELECT fecha, compra, venta FROM (${stream_fx_quotes})
