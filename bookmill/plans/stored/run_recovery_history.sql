WITH ledger AS (
    SELECT *, min(run_id) FILTER (status = 'COMPLETED') OVER (PARTITION BY arrival_id, attempt) AS completed_run
    FROM job_runs
)
SELECT
    arrival_id,
    attempt,
    count(*) AS runs,
    completed_run,
    count(*) FILTER (status IN ('FAILED', 'ABANDONED') AND (completed_run IS NULL OR run_id < completed_run))
        AS setbacks,
    last(status ORDER BY run_id) AS last_status,
    min(start_time) AS first_started_at,
    epoch_us(min(end_time) FILTER (run_id = completed_run)) - epoch_us(first_started_at) AS micros_to_complete,
    string_split(last(exit_message ORDER BY run_id) FILTER (exit_message IS NOT NULL), chr(10))[1] AS last_error
FROM ledger
GROUP BY arrival_id, attempt, completed_run
