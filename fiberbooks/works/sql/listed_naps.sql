-- The access point labels that each described work lists.
SELECT DISTINCT *
FROM (SELECT card_id, unnest(string_split(replace(naps, ' ', ''), ',')) AS nap FROM (${latest_descriptions}))
WHERE nap <> ''
