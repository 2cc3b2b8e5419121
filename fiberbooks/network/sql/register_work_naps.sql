SELECT first(card_id ORDER BY exported_on, card_id) AS card_id, replace(piece, '.', '') AS nap
FROM (SELECT card_id, exported_on, unnest(string_split(replace(naps, ' ', ''), ',')) AS piece FROM (${pivot_properties}))
WHERE piece <> ''
GROUP BY ALL
