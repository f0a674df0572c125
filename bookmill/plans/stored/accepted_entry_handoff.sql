WITH last_runs AS (FROM job_runs QUALIFY run_id = max(run_id) OVER (PARTITION BY arrival_id))
SELECT arrival_id, sequence, run_id, initg_pty, business_date, e2e, currency, amount, content_hash
FROM last_runs AS run
JOIN outcomes ON outcomes.job_name = coalesce(run.job_name, 'local-' || run_id)
JOIN tx_header USING (arrival_id)
JOIN tx_entry USING (arrival_id)
WHERE status = 'COMPLETED' AND verdict = 'BUSINESS_ACCEPTED' AND sequence BETWEEN 1 AND tx_count
QUALIFY count(*) OVER (PARTITION BY arrival_id) = tx_count
