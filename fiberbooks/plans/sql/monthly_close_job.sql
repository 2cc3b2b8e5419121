WITH stored_ports AS (${rollout_job}) FROM (WITH stored_history AS (${contract_job_main}) FROM (${contract_job_bwa}))
