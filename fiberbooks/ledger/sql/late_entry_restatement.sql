WITH closes AS (
    SELECT
        *,
        (date_trunc('month', entry_date - 28) + INTERVAL 1 MONTH)::DATE + 27 AS due_close,
        greatest(due_close, (date_trunc('month', recorded_at::DATE - 28) + INTERVAL 1 MONTH)::DATE + 27) AS seen_close
    FROM (${ledger_effects})
    WHERE entry_date IS NOT NULL
), arrivals AS (
    SELECT tenant, kind, due_close, seen_close, count(*) AS entries, coalesce(sum(signed), 0)::DECIMAL(18, 2) AS amount
    FROM closes
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY tenant, kind, due_close ORDER BY seen_close)::DECIMAL(18, 2) AS restated
FROM arrivals
