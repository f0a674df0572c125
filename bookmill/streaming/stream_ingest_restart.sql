-- uses: decided_launches, ingest_entry_table
SELECT
    launch.launch_id,
    arrival_id,
    status,
    reason,
    count(sequence) AS entries_stored,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_stored
FROM decided_launches AS launch
LEFT JOIN ingest_entry_table USING (arrival_id)
GROUP BY ALL
