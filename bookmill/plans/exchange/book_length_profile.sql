-- uses: book_texts, book_record_scan
WITH measured AS MATERIALIZED (
    SELECT
        input_file,
        length(text) AS size,
        length(lines[1]) AS header_size,
        length(lines[2]) AS first_size,
        ends_with(text, chr(10)) AS terminated
    FROM book_texts
)
SELECT
    book.input_file,
    any_value(size) AS size_bytes,
    any_value(header_size)::INT AS header_length,
    count(record_index) AS details,
    count(*) FILTER (layout = 'V1') AS v1_details,
    count(*) FILTER (layout = 'V2') AS v2_details,
    count(*) FILTER (layout = 'V3') AS v3_details,
    count(*) FILTER (layout = 'UNKNOWN') AS unknown_details,
    min(record_length) AS min_length,
    max(record_length) AS max_length,
    (min(record_index) FILTER (record_length != first_size))::INT AS first_uneven_sequence,
    any_value(terminated) AS ends_with_newline
FROM measured AS book
LEFT JOIN (FROM book_record_scan WHERE record_index > 0) AS detail USING (input_file)
GROUP BY book.input_file
