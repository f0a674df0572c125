SELECT
    arrival_id,
    tx_count,
    count(sequence) AS entries,
    count(DISTINCT sequence) AS distinct_sequences,
    max(sequence) AS max_sequence,
    CASE
        WHEN tx_count < 1 THEN 0
        ELSE tx_count - count(DISTINCT sequence) FILTER (sequence BETWEEN 1 AND tx_count)
    END AS missing,
    CASE WHEN tx_count IS NOT NULL THEN count(*) FILTER (sequence NOT BETWEEN 1 AND tx_count) END AS surplus,
    CASE
        WHEN tx_count IS NULL THEN 'NO_HEADER'
        WHEN missing > 0 THEN 'INCOMPLETE'
        WHEN surplus > 0 THEN 'SURPLUS'
        ELSE 'COMPLETE'
    END AS state
FROM tx_header
FULL JOIN tx_entry USING (arrival_id)
GROUP BY arrival_id, tx_count
