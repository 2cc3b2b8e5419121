SELECT nap, card_id FROM (${listed_naps}) WHERE nap IN (SELECT nap FROM stored_ports WHERE card_id IS NULL)
