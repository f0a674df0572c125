SELECT
    arrival_id,
    count(line) AS exported,
    count(*) FILTER (line IS NULL) AS null_lines,
    arg_min(line, sequence) AS first_line,
    arg_max(line, sequence) AS last_line,
    sha256(coalesce(string_agg(line || chr(10), '' ORDER BY sequence), '')) AS listing_sha256
FROM (SELECT *, sequence || '|' || e2e || '|' || content_hash AS line FROM tx_entry)
GROUP BY arrival_id
