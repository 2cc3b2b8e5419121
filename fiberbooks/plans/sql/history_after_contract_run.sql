-- The three steps for the tenant in `run`, each reading the one before it under the name of the history.
WITH stored_history AS (${history_with_snapshot}) FROM (
    WITH stored_history AS (${history_with_tech_changes}) FROM (${history_with_amounts})
)
