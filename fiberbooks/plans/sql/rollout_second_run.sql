WITH first_run AS (${rollout_job}), second_run AS (WITH stored_ports AS (FROM first_run) FROM (${rollout_job}))
SELECT s.*, f.fecha_alta AS first_fecha_alta FROM second_run s LEFT JOIN first_run f USING (id)
