WITH run AS (SELECT 'main' AS tenant) FROM (${history_with_tech_changes})
