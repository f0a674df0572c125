-- Each launch with its final status, refusals included, with the V1 gate closed.
-- uses: judged_launches
WITH launches AS (FROM judged_launches WHERE NOT v1_enabled),
checked AS (
    SELECT
        *,
        EXISTS (
            FROM job_runs AS run
            WHERE run.arrival_id = launch.arrival_id AND run.attempt IS NOT DISTINCT FROM launch.attempt
                AND run.status = 'COMPLETED'
        ) OR EXISTS (
            FROM launches AS earlier
            WHERE earlier.arrival_id = launch.arrival_id AND earlier.attempt IS NOT DISTINCT FROM launch.attempt
                AND earlier.launch_id < launch.launch_id AND earlier.status != 'FAILED'
        ) AS refused
    FROM launches AS launch
)
SELECT * EXCLUDE (refused) REPLACE (if(refused, 'REFUSED', status) AS status, if(refused, NULL, reason) AS reason)
FROM checked
