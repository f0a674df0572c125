-- uses: header_parse, book_length_profile
WITH books AS (
    SELECT
        client_dir,
        layout_version AS declared_version,
        CASE
            WHEN details = 0 THEN 'NONE'
            WHEN unknown_details > 0 THEN 'UNKNOWN'
            WHEN details = v1_details THEN 'V1'
            WHEN details = v2_details THEN 'V2'
            WHEN details = v3_details THEN 'V3'
            ELSE 'MIXED'
        END AS detail_layout,
        details,
        header_length,
        landed_at,
        row_number() OVER (PARTITION BY client_dir ORDER BY landed_at DESC, input_file DESC) AS recency
    FROM book_files
    JOIN header_parse USING (input_file)
    JOIN book_length_profile USING (input_file, header_length)
)
SELECT
    client_dir,
    declared_version,
    detail_layout,
    count(*) AS books,
    sum(details)::BIGINT AS details,
    count(*) FILTER (header_length > 109) AS padded_headers,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    min(recency) = 1 AS is_latest
FROM books
GROUP BY ALL
