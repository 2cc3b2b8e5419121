FROM (${latest_ticket})
