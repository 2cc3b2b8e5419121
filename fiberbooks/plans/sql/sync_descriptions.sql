SELECT * EXCLUDE (exported_on) FROM (${latest_descriptions})
