-- Every response with its quote, and the reason why it is invalid.
WITH answered AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM fx_records
)
SELECT
    requested_for,
    fetched_at,
    http_status,
    payload,
    CASE WHEN regexp_full_match(doc ->> 'fecha', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(doc ->> 'fecha' AS DATE) END
        AS fecha,
    CASE WHEN json_type(doc, 'compra') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'compra' AS DECIMAL(18, 4)) END
        AS compra,
    CASE WHEN json_type(doc, 'venta') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'venta' AS DECIMAL(18, 4)) END
        AS venta,
    CASE
        WHEN http_status IS NULL THEN 'no answer'
        WHEN http_status >= 400 THEN 'error status'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
        WHEN fecha IS NULL THEN 'bad date'
        WHEN compra IS NULL OR venta IS NULL THEN 'bad price'
    END AS reason
FROM answered
