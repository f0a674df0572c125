-- The verdict on each book with the V1 gate open and closed, without a name and under each token it is launched with.
-- uses: queued_launches, book_record_scan, book_length_profile, header_parse, detail_parse
WITH cases AS (
    SELECT *, unnest([false, true]) AS v1_enabled
    FROM (SELECT input_file, client_token FROM queued_launches UNION SELECT input_file, NULL FROM book_files)
),
unknown AS (
    SELECT input_file, arg_min(record_length, record_index) AS unknown_length
    FROM book_record_scan
    WHERE record_index > 0 AND layout = 'UNKNOWN'
    GROUP BY input_file
),
found AS (
    SELECT
        input_file,
        client_token,
        v1_enabled,
        CASE
            WHEN size_bytes = 0 THEN 'empty file'
            WHEN profile.header_length < 109 THEN 'header shorter than attested content length 109'
            WHEN unknown_details > 0 THEN 'detail LRECL ' || unknown_length || ' matches no layout'
            WHEN layout_version IS NULL THEN 'FAILED'
            WHEN layout_version = 1 AND NOT v1_enabled THEN 'V1 layout fails closed in production (A-2)'
            WHEN tx_count IS NULL THEN 'FAILED'
            WHEN tx_count != details THEN 'header tx_count=' || tx_count || ' but file has ' || details
            WHEN client_token != initg_pty
                THEN 'R-31 mismatch: filename client ' || client_token || ' != header destination ' || initg_pty
            WHEN length(client_token) > 16 OR min_length != max_length OR (v1_details > 0 AND NOT v1_enabled)
                OR input_file IN (SELECT input_file FROM detail_parse WHERE amount IS NULL) THEN 'FAILED'
            ELSE 'ACCEPTED'
        END AS finding
    FROM cases
    JOIN book_length_profile AS profile USING (input_file)
    LEFT JOIN header_parse USING (input_file)
    LEFT JOIN unknown USING (input_file)
)
SELECT
    * EXCLUDE (finding),
    if(finding IN ('ACCEPTED', 'FAILED'), finding, 'FILE_FATAL') AS status,
    if(status = 'FILE_FATAL', finding, NULL) AS reason
FROM found
