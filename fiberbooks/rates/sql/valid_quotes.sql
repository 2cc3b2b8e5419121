SELECT * EXCLUDE (reason) FROM (${parsed_responses}) WHERE reason IS NULL
