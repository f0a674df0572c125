-- uses: ingest_header_table, ingest_entry_table
SELECT
    arrival_id,
    msg_id,
    initg_pty,
    business_date,
    tx_count,
    count(sequence) AS entries,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS control_total
FROM ingest_header_table
LEFT JOIN ingest_entry_table USING (arrival_id)
GROUP BY ALL
