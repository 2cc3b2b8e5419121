SELECT * FROM customer_log WHERE log_action ILIKE '%nodo%' AND new_value ILIKE '%ftth%'
