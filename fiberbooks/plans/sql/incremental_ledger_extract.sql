WITH runs(run_no, previous_day) AS (
    VALUES (1, NULL), (2, DATE '2023-10-28'), (3, DATE '2023-11-28'), (4, DATE '2023-12-28')
), entries AS (
    SELECT *, 1 + (SELECT count(*) FROM runs WHERE previous_day < recorded_at::DATE) AS copied_in FROM billing_ledger
)
SELECT
    run_no, tenant, kind,
    count(*) FILTER (copied_in = run_no) AS entries,
    coalesce(sum(amount) FILTER (copied_in = run_no), 0)::DECIMAL(18, 2) AS amount_sum,
    count(*) FILTER (copied_in = run_no AND entry_date <= previous_day) AS backdated,
    count(*) FILTER (copied_in <= run_no) AS stored_entries
FROM entries, runs
GROUP BY ALL
