-- All columns but run_id, which is only required to be unique and to rise.
-- uses: queued_launches, ingest_books
WITH ran AS (
    SELECT *, launch_id = min(launch_id) OVER (PARTITION BY arrival_id) AS crashed
    FROM ingest_books
    JOIN (SELECT launch_id, input_file, original_name FROM queued_launches) USING (launch_id)
    WHERE status != 'REFUSED'
),
runs AS (SELECT *, unnest(if(crashed, [1, 2], [1])) AS run_no FROM ran)
SELECT
    launch_id,
    run_no,
    arrival_id,
    attempt,
    input_file,
    original_name,
    CASE WHEN crashed AND run_no = 1 THEN 'ABANDONED' WHEN status = 'FAILED' THEN 'FAILED' ELSE 'COMPLETED' END
        AS run_status,
    if(run_status = 'COMPLETED', runs.reason, NULL) AS reason,
    entries_stored
FROM runs
