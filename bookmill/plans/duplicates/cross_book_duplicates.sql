SELECT
    arrival_id,
    sequence,
    first(arrival_id) OVER copies AS first_arrival,
    first(sequence) OVER copies AS first_sequence,
    e2e = first(e2e) OVER copies AS same_reference,
    currency,
    amount
FROM tx_entry
JOIN tx_header USING (arrival_id)
WHERE content_hash IS NOT NULL
WINDOW copies AS (
    PARTITION BY initg_pty, business_date, content_hash ORDER BY tx_header.created_at, arrival_id, sequence
)
QUALIFY arrival_id != first_arrival
