-- uses: judged_launches, detail_parse
SELECT
    launch_id,
    content_hash,
    arrival_id,
    count(*) AS copies,
    min(sequence) AS first_sequence,
    max(sequence) AS last_sequence,
    count(DISTINCT e2e) AS distinct_refs,
    arg_min(currency, sequence) AS currency,
    (sum(amount) - arg_min(amount, sequence))::DECIMAL(28, 2) AS excess_amount
FROM judged_launches
JOIN detail_parse USING (input_file)
WHERE status = 'ACCEPTED' AND NOT v1_enabled
GROUP BY launch_id, content_hash, arrival_id
HAVING copies > 1
