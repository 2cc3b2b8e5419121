WITH postings AS (
    SELECT * FROM (${ledger_effects}) WHERE customer_id IS NOT NULL AND entry_date IS NOT NULL
), debts AS (
    SELECT *, sum(effect) OVER (PARTITION BY tenant, customer_id ORDER BY entry_date, kind = 'payment', entry_id) AS due
    FROM postings
    WHERE effect > 0
), credits AS (
    SELECT DISTINCT
        tenant, customer_id, entry_date AS day,
        -sum(effect) OVER (PARTITION BY tenant, customer_id ORDER BY entry_date) AS credited
    FROM postings
    WHERE effect < 0
), all_credits AS (
    SELECT tenant, customer_id, max(credited) AS total FROM credits GROUP BY ALL
)
SELECT
    d.tenant, kind, entry_id, d.customer_id, entry_date, effect AS debt,
    greatest(0, least(effect, due - coalesce(total, 0)))::DECIMAL(18, 2) AS open_amount,
    CASE WHEN open_amount = 0 THEN greatest(c.day, entry_date) END AS settled_on
FROM debts d
LEFT JOIN all_credits USING (tenant, customer_id)
ASOF LEFT JOIN credits c ON c.tenant = d.tenant AND c.customer_id = d.customer_id AND d.due <= c.credited
