-- uses: relaunched_runs, detail_parse
WITH entries AS (
    FROM (
        SELECT arrival_id, sequence, amount, run_id
        FROM relaunched_runs
        JOIN detail_parse USING (input_file)
        WHERE status = 'ACCEPTED'
        UNION ALL
        SELECT arrival_id, sequence, amount, NULL FROM tx_entry
    )
    QUALIFY row_number() OVER (PARTITION BY arrival_id, sequence ORDER BY run_id DESC NULLS LAST) = 1
)
SELECT
    run_id,
    arrival_id,
    status,
    (SELECT count(*) FROM tx_entry WHERE arrival_id = relaunched_runs.arrival_id) AS entries_before,
    (SELECT count(*) FROM entries WHERE arrival_id = relaunched_runs.arrival_id) AS entries_after,
    (SELECT coalesce(sum(amount), 0) FROM entries WHERE arrival_id = relaunched_runs.arrival_id)::DECIMAL(28, 2)
        AS amount_after
FROM relaunched_runs
