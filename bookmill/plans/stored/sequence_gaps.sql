WITH starts AS (
    (SELECT arrival_id, 1::BIGINT AS start FROM tx_header UNION SELECT arrival_id, sequence::BIGINT + 1 FROM tx_entry)
    EXCEPT
    SELECT arrival_id, sequence FROM tx_entry
),
gaps AS (
    SELECT
        *,
        least(
            tx_count, (SELECT min(sequence) - 1 FROM tx_entry WHERE arrival_id = starts.arrival_id AND sequence > start)
        ) AS last_missing
    FROM starts
    JOIN tx_header USING (arrival_id)
    WHERE start BETWEEN 1 AND tx_count
)
SELECT arrival_id, start::INT AS first_missing, last_missing, last_missing - start + 1 AS missing, initg_pty FROM gaps
