WITH changes AS (
    SELECT tenant, codigo_cliente AS code, max(fecha_cambio_tec)::DATE AS changed_on
    FROM (${resolved_tickets})
    WHERE fecha_cambio_tec IS NOT NULL AND codigo_cliente IS NOT NULL
    GROUP BY ALL
), entries AS (
    SELECT *, entry_date - changed_on AS days
    FROM changes
    LEFT JOIN billing_customer USING (tenant, code)
    LEFT JOIN (${ledger_effects}) USING (tenant, customer_id)
)
SELECT
    tenant, code, changed_on,
    coalesce(sum(signed) FILTER (kind = 'bill' AND days BETWEEN -90 AND -1), 0)::DECIMAL(18, 2) AS billed_before,
    coalesce(sum(signed) FILTER (kind = 'bill' AND days BETWEEN 0 AND 89), 0)::DECIMAL(18, 2) AS billed_after,
    coalesce(sum(signed) FILTER (kind = 'payment' AND days BETWEEN -90 AND -1), 0)::DECIMAL(18, 2) AS paid_before,
    coalesce(sum(signed) FILTER (kind = 'payment' AND days BETWEEN 0 AND 89), 0)::DECIMAL(18, 2) AS paid_after
FROM entries
GROUP BY tenant, code, changed_on
