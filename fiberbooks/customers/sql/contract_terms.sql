-- Contracts with the end that counts for them.
SELECT *, CASE WHEN status ILIKE '%low%' THEN list_max(detail_to_dates) ELSE to_date END AS fin_contrato
FROM billing_contract
