-- uses: decided_launches, header_parse, ingest_entry_table
SELECT
    launch_id,
    arrival_id,
    attempt,
    status,
    reason,
    if(status = 'ACCEPTED', tx_count, 0)::BIGINT AS entries_written,
    (SELECT count(*) FROM ingest_entry_table AS entry WHERE entry.arrival_id = launch.arrival_id) AS entries_stored
FROM decided_launches AS launch
LEFT JOIN header_parse USING (input_file)
