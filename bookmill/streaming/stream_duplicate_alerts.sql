SELECT
    arrival_id,
    content_hash,
    count(*) AS copies,
    min(sequence) AS first_sequence,
    max(sequence) AS last_sequence,
    list_sum(list(amount ORDER BY sequence)[2:])::DECIMAL(28, 2) AS excess_amount,
    max(created_at) AS last_seen_at
FROM tx_entry
WHERE content_hash IS NOT NULL
GROUP BY arrival_id, content_hash
HAVING copies > 1
