-- Ledger rows with their signed amount and their effect on the account's debt.
SELECT
    *,
    CASE WHEN kind = 'bill' AND bill_type_id IN (4, 8, 11, 15, 17) THEN -amount ELSE amount END AS signed,
    CASE WHEN kind = 'bill' THEN signed ELSE -amount END AS effect
FROM billing_ledger
