WITH accounts AS (
    SELECT *, ltrim(code::VARCHAR, '0') AS digits FROM billing_customer
), seals AS (
    SELECT tenant, ltrim(codigo_cliente, '0') AS digits FROM (${coded_ports}) WHERE all_digits AND tenant IS NOT NULL
), legacy AS (
    SELECT *, CASE WHEN regexp_full_match(codigo_cliente, '[0-9]+') THEN ltrim(codigo_cliente, '0') END AS digits
    FROM stored_history
), tested AS (
    SELECT
        h.* EXCLUDE (digits),
        (SELECT list(DISTINCT a.tenant) FROM accounts a WHERE a.digits = h.digits) AS by_account,
        (
            SELECT list(DISTINCT a.tenant)
            FROM accounts a JOIN billing_contract USING (tenant, customer_id)
            WHERE a.digits = h.digits AND from_date = h.inicio_contrato
        ) AS by_contract,
        (SELECT list(DISTINCT s.tenant) FROM seals s WHERE s.digits = h.digits) AS by_seal
    FROM legacy h
)
SELECT
    * EXCLUDE (by_account, by_contract, by_seal) REPLACE (
        CASE 1 WHEN len(by_account) THEN by_account[1] WHEN len(by_contract) THEN by_contract[1] WHEN len(by_seal) THEN by_seal[1] END
            AS tenant
    ),
    CASE
        WHEN len(by_account) = 1 THEN 'by_account'
        WHEN len(by_contract) = 1 THEN 'by_contract'
        WHEN len(by_seal) = 1 THEN 'by_seal'
        WHEN 2 IN (len(by_account), len(by_contract), len(by_seal)) THEN 'ambiguous'
        ELSE 'unknown'
    END AS outcome
FROM tested
