-- uses: book_texts
WITH records AS (
    SELECT input_file, generate_subscripts(lines, 1) - 1 AS record_index, unnest(lines) AS record_text FROM book_texts
)
SELECT
    input_file,
    record_index,
    (sum(length(record_text) + 1) OVER (PARTITION BY input_file ORDER BY record_index)
        - length(record_text) - 1)::BIGINT AS byte_offset,
    length(record_text)::INT AS record_length,
    CASE
        WHEN record_index = 0 THEN if(record_length >= 109, 'HEADER', 'UNKNOWN')
        ELSE CASE record_length WHEN 161 THEN 'V1' WHEN 169 THEN 'V2' WHEN 204 THEN 'V3' ELSE 'UNKNOWN' END
    END AS layout,
    record_text
FROM records
