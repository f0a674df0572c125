-- uses: book_record_scan, header_parse
WITH records AS (
    SELECT
        *,
        max(record_index) OVER book AS details,
        arg_min(record_length, record_index) FILTER (layout IN ('V1', 'V2', 'V3')) OVER book AS usual_length
    FROM book_record_scan
    WINDOW book AS (PARTITION BY input_file)
)
SELECT
    input_file,
    record_index,
    CASE
        WHEN record_index = 0 THEN CASE
            WHEN record_length < 109 THEN 'SHORT_HEADER'
            WHEN layout_version IS NULL THEN 'BAD_VERSION'
            WHEN layout_version = 1 THEN 'LEGACY_VERSION'
            WHEN tx_count IS NULL THEN 'BAD_COUNT'
            WHEN tx_count != details THEN 'WRONG_COUNT'
        END
        WHEN layout = 'UNKNOWN' THEN 'UNKNOWN_LENGTH'
        WHEN layout = 'V1' THEN 'LEGACY_LAYOUT'
        WHEN record_length != usual_length THEN 'UNEVEN_LENGTH'
        WHEN record_text[78:92] NOT SIMILAR TO '[0-9]{15}' THEN 'BAD_AMOUNT'
    END AS fault,
    record_length,
    record_text
FROM records
LEFT JOIN header_parse USING (input_file)
WHERE fault IS NOT NULL
