SELECT
    initg_pty,
    e2e,
    count(*) AS uses,
    count(DISTINCT arrival_id) AS arrival_count,
    count(DISTINCT content_hash) AS distinct_hashes,
    if(distinct_hashes > 1, 'CLASH', 'REPEAT') AS kind,
    first(arrival_id ORDER BY tx_header.created_at, arrival_id, sequence) AS first_arrival,
    first(sequence ORDER BY tx_header.created_at, arrival_id, sequence) AS first_sequence
FROM tx_entry
JOIN tx_header USING (arrival_id)
WHERE e2e != ''
GROUP BY initg_pty, e2e
HAVING uses > 1
