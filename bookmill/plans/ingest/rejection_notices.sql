-- uses: decided_launches
SELECT
    arrival_id,
    client_dir,
    launch_id,
    original_name,
    reason,
    count(*) FILTER (status = 'FILE_FATAL') OVER arrival AS rejections,
    bool_or(status = 'ACCEPTED') OVER arrival AS accepted_before
FROM decided_launches
JOIN book_files USING (input_file)
WHERE status IN ('ACCEPTED', 'FILE_FATAL')
WINDOW arrival AS (PARTITION BY arrival_id)
QUALIFY launch_id = max(launch_id) OVER arrival AND status = 'FILE_FATAL'
