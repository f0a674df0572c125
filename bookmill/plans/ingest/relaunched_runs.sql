-- Each interrupted run, with the status of its relaunch.
-- uses: book_judgements, header_parse
WITH last_runs AS (
    SELECT *, nullif(regexp_extract(original_name, '(?s)^([^_]+)_.+\.txt\z', 1), '') AS token
    FROM job_runs
    WINDOW same AS (PARTITION BY arrival_id, attempt)
    QUALIFY run_id = max(run_id) OVER same AND count(*) FILTER (status = 'COMPLETED') OVER same = 0
)
SELECT
    run_id,
    arrival_id,
    attempt,
    input_file,
    coalesce(job_name, 'local-' || run_id) AS job_name,
    CASE
        WHEN unnamed.status = 'FILE_FATAL' THEN 'FILE_FATAL'
        WHEN layout_version IS NULL OR tx_count IS NULL THEN 'FAILED'
        WHEN token != initg_pty THEN 'FILE_FATAL'
        WHEN length(token) > 16 THEN 'FAILED'
        ELSE unnamed.status
    END AS status
FROM last_runs AS run
LEFT JOIN (FROM book_judgements WHERE client_token IS NULL AND NOT v1_enabled) AS unnamed USING (input_file)
LEFT JOIN header_parse USING (input_file)
WHERE run.status IN ('FAILED', 'ABANDONED') OR run.status = 'STARTED'
    AND coalesce(last_updated < (SELECT max(last_updated) FROM job_runs) - INTERVAL 60 SECONDS, true)
