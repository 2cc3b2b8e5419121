-- The works whose budgets are predicted, and what the prediction is learned from.
SELECT card_id, tipo_obra, count(nap) AS nap_count, valor_presupuesto::DECIMAL(18, 2) AS budget_usd
FROM (${latest_descriptions}) LEFT JOIN (${listed_naps}) USING (card_id)
GROUP BY ALL
