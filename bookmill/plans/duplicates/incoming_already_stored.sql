-- uses: detail_parse
WITH looked_up AS (
    SELECT
        input_file,
        sequence,
        (SELECT min(created_at) FROM tx_entry WHERE content_hash = detail.content_hash) AS stored_at,
        EXISTS (FROM tx_entry WHERE content_hash = detail.content_hash AND e2e = detail.e2e) AS same_payment
    FROM detail_parse AS detail
)
SELECT
    input_file,
    count(sequence) AS details,
    count(stored_at) AS known_content,
    count(*) FILTER (same_payment) AS known_payments,
    min(stored_at) AS first_stored_at,
    details > 0 AND details = known_payments AS full_replay
FROM book_files
LEFT JOIN looked_up USING (input_file)
GROUP BY input_file
