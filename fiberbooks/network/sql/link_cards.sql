SELECT p.* REPLACE (coalesce(l.card_id, p.card_id) AS card_id)
FROM stored_ports p
LEFT JOIN (SELECT nap, min(card_id) AS card_id FROM (${nap_card_links}) GROUP BY nap) l ON l.nap = p.nap
