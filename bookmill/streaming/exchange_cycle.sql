-- uses: relaunched_runs, decided_launches, header_parse, detail_parse
WITH new_runs AS (
    SELECT [1, run_id] AS turn, arrival_id, input_file, job_name, status FROM relaunched_runs
    UNION ALL
    SELECT [2, launch_id], arrival_id, input_file, coalesce(job_name, 'local-' || launch_id), status
    FROM decided_launches AS launch
    WHERE status != 'REFUSED' AND NOT EXISTS (
        FROM relaunched_runs AS run
        WHERE run.arrival_id = launch.arrival_id AND run.attempt IS NOT DISTINCT FROM launch.attempt
            AND run.status != 'FAILED'
    )
),
final_runs AS (
    FROM (
        SELECT turn, arrival_id, job_name, status != 'FAILED' AS completed FROM new_runs
        UNION ALL
        SELECT [0, run_id], arrival_id, coalesce(job_name, 'local-' || run_id), coalesce(status = 'COMPLETED', false)
        FROM job_runs
    )
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY turn DESC) = 1
),
files AS (
    SELECT job_name, first(verdict ORDER BY turn) AS verdict
    FROM (
        SELECT turn, job_name, 'BUSINESS_' || status AS verdict FROM new_runs WHERE status != 'FAILED'
        UNION ALL
        SELECT [0, 0], job_name, verdict FROM outcomes
    )
    GROUP BY job_name
),
headers AS (
    SELECT arrival_id, last(tx_count ORDER BY turn) AS tx_count
    FROM (
        SELECT turn, arrival_id, tx_count FROM new_runs JOIN header_parse USING (input_file) WHERE status = 'ACCEPTED'
        UNION ALL
        SELECT [0, 0], arrival_id, tx_count FROM tx_header
    )
    GROUP BY arrival_id
),
final_entries AS (
    SELECT arrival_id, sequence, last(amount ORDER BY turn) AS amount
    FROM (
        SELECT turn, arrival_id, sequence, amount
        FROM new_runs JOIN detail_parse USING (input_file)
        WHERE status = 'ACCEPTED'
        UNION ALL
        SELECT [0, 0], arrival_id, sequence, amount FROM tx_entry
    )
    GROUP BY arrival_id, sequence
),
declared AS (
    SELECT arrival_id, count(*) AS filled, sum(amount) AS total
    FROM final_entries JOIN headers USING (arrival_id)
    WHERE sequence BETWEEN 1 AND tx_count
    GROUP BY arrival_id
)
SELECT
    arrival_id,
    job_name,
    completed,
    verdict,
    coalesce(completed AND verdict = 'BUSINESS_ACCEPTED' AND coalesce(filled, 0) >= tx_count, false) AS ready,
    if(ready, coalesce(filled, 0), 0) AS entries,
    if(ready, coalesce(total, 0), 0)::DECIMAL(28, 2) AS amount
FROM final_runs
LEFT JOIN files USING (job_name)
LEFT JOIN headers USING (arrival_id)
LEFT JOIN declared USING (arrival_id)
