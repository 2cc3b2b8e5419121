-- Each work's description from the latest export that gives one, with that export's date.
SELECT * FROM (${pivot_properties}) QUALIFY exported_on = max(exported_on) OVER (PARTITION BY card_id)
