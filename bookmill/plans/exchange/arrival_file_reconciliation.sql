-- uses: queued_launches
SELECT
    input_file,
    CASE
        WHEN size_bytes IS NULL THEN 'MISSING'
        WHEN count(launch_id) = 0 THEN 'NEVER_LAUNCHED'
        WHEN count(DISTINCT arrival_id) > 1 THEN 'SHARED'
        ELSE 'SINGLE'
    END AS state,
    client_dir,
    size_bytes,
    count(launch_id) AS launches,
    count(DISTINCT arrival_id) AS arrival_count,
    min(requested_at) AS first_requested_at,
    count(launch_id) FILTER (client_token IS NULL) AS unnamed_launches,
    count(launch_id) FILTER (client_token != client_dir) AS foreign_launches
FROM (SELECT input_file, client_dir, octet_length(content) AS size_bytes FROM book_files)
FULL JOIN (FROM queued_launches WHERE input_file IS NOT NULL) USING (input_file)
GROUP BY input_file, client_dir, size_bytes
