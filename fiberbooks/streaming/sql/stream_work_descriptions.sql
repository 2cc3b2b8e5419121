FROM (${latest_descriptions})
