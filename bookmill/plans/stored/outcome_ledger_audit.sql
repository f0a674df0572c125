SELECT
    job_name,
    count(run_id) AS runs,
    count(*) FILTER (status = 'COMPLETED') AS completed_runs,
    min(run_id) FILTER (status = 'COMPLETED') AS first_completed_run,
    verdict,
    CASE
        WHEN verdict IS NULL THEN if(completed_runs > 0, 'MISSING', 'UNFINISHED')
        ELSE CASE completed_runs WHEN 0 THEN 'UNFOUNDED' WHEN 1 THEN 'OK' ELSE 'MASKED' END
    END AS state
FROM (SELECT run_id, status, coalesce(job_name, 'local-' || run_id) AS job_name FROM job_runs)
FULL JOIN outcomes USING (job_name)
GROUP BY job_name, verdict
