-- uses: decided_launches, book_verdicts
WITH completions AS (
    SELECT arrival_id, attempt, run_id, NULL AS launch_id, input_file FROM job_runs WHERE status = 'COMPLETED'
    UNION ALL
    SELECT arrival_id, attempt, NULL, launch_id, input_file
    FROM decided_launches
    WHERE status IN ('ACCEPTED', 'FILE_FATAL')
)
SELECT
    launch.launch_id,
    launch.arrival_id,
    launch.attempt,
    book_verdicts.status AS book_status,
    done.run_id AS completed_run,
    done.launch_id AS completed_launch,
    launch.input_file IS DISTINCT FROM done.input_file AS other_file
FROM decided_launches AS launch
JOIN book_verdicts USING (launch_id)
JOIN completions AS done ON done.arrival_id = launch.arrival_id AND done.attempt IS NOT DISTINCT FROM launch.attempt
WHERE launch.status = 'REFUSED'
QUALIFY row_number() OVER (PARTITION BY launch.launch_id ORDER BY done.run_id) = 1
