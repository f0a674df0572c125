-- uses: judged_launches
SELECT
    coalesce(book_files.client_dir, '(missing)') AS client_dir,
    date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS week_start,
    count(*) AS launches,
    count(*) FILTER (status = 'ACCEPTED') AS accepted,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'FILE_FATAL') AS file_fatal,
    count(*) FILTER (reason = 'empty file') AS empty_file,
    count(*) FILTER (reason LIKE 'header shorter%') AS short_header,
    count(*) FILTER (reason LIKE 'detail LRECL%') AS unknown_length,
    count(*) FILTER (reason LIKE 'V1 layout%') AS legacy_layout,
    count(*) FILTER (reason LIKE 'header tx_count%') AS wrong_count,
    count(*) FILTER (reason LIKE 'R-31 mismatch%') AS name_mismatch,
    file_fatal / launches AS rejection_rate
FROM judged_launches
LEFT JOIN book_files USING (input_file)
WHERE NOT v1_enabled
GROUP BY 1, 2
