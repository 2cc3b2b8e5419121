WITH after_1 AS (${sync_ports}),
after_2 AS (WITH stored_ports AS (FROM after_1) FROM (${apply_reservations})),
after_3 AS (WITH stored_ports AS (FROM after_2), run AS (SELECT 'main' AS tenant) FROM (${ports_dated_for_tenant})),
after_4 AS (WITH stored_ports AS (FROM after_3), run AS (SELECT 'bwa' AS tenant) FROM (${ports_dated_for_tenant})),
after_5 AS (WITH stored_ports AS (FROM after_4) FROM (${link_cards})),
after_6 AS (WITH stored_ports AS (FROM after_5) FROM (${refresh_port_occupancy})),
listed AS (${port_inventory}),
states AS (
    SELECT 0 AS step_no, id, to_json(p) AS port FROM stored_ports p
    UNION ALL SELECT 1, id, to_json(p) FROM after_1 p
    UNION ALL SELECT 2, id, to_json(p) FROM after_2 p
    UNION ALL SELECT 3, id, to_json(p) FROM after_3 p
    UNION ALL SELECT 4, id, to_json(p) FROM after_4 p
    UNION ALL SELECT 5, id, to_json(p) FROM after_5 p
    UNION ALL SELECT 6, id, to_json(p) FROM after_6 p
),
steps AS (
    SELECT 1 AS step_no, 'ports' AS step, count(id) AS rows_submitted FROM listed
    UNION ALL
    SELECT 2, 'reservations', count(*) FROM (WITH stored_ports AS (FROM after_1) FROM (${installed_reservations}))
    UNION ALL
    SELECT 3, 'activation_main', count(*) FILTER (tenant = 'main')
    FROM (WITH stored_ports AS (FROM after_2) FROM (${pending_activation_preview}))
    UNION ALL
    SELECT 4, 'activation_bwa', count(*) FILTER (tenant = 'bwa')
    FROM (WITH stored_ports AS (FROM after_3) FROM (${pending_activation_preview}))
    UNION ALL
    SELECT 5, 'cards', count(*) FROM (WITH stored_ports AS (FROM after_4) FROM (${nap_card_links}))
    UNION ALL
    SELECT 6, 'occupancy', count(*) FROM listed
)
SELECT
    steps.*,
    count(later.id) FILTER (earlier.id IS NULL) AS rows_inserted,
    count(*) FILTER (earlier.port <> later.port) AS rows_changed
FROM steps
LEFT JOIN states later ON later.step_no = steps.step_no
LEFT JOIN states earlier ON earlier.step_no = steps.step_no - 1 AND earlier.id = later.id
GROUP BY ALL
