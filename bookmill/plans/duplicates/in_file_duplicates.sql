SELECT
    arrival_id,
    sequence,
    content_hash,
    min(sequence) OVER copies AS first_sequence,
    (row_number() OVER copies)::INT AS copy_no
FROM tx_entry
WHERE content_hash IS NOT NULL
WINDOW copies AS (PARTITION BY arrival_id, content_hash ORDER BY sequence)
QUALIFY copy_no > 1
