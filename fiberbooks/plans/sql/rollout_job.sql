-- Each step reads the one before it under the name of the port table.
WITH stored_ports AS (${sync_ports}) FROM (
    WITH stored_ports AS (${apply_reservations}) FROM (
        WITH stored_ports AS (${apply_activation_dates}) FROM (
            WITH stored_ports AS (${link_cards}) FROM (${refresh_port_occupancy})
        )
    )
)
