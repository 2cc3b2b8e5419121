SELECT tenant, contract_id, list_max(detail_to_dates) AS last_service_end, fin_contrato FROM (${contract_terms})
