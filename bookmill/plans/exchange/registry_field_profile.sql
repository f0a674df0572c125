-- uses: book_record_scan, padding
WITH applied AS (
    SELECT
        field.layout,
        field_name,
        trim(substr(left(record_text, greatest(end_pos, 0)), greatest(start_pos, 0)::BIGINT + 1), (FROM padding))
            AS value
    FROM record_layouts AS field
    JOIN book_record_scan AS record ON (field.layout = 'HEADER') = (record_index = 0)
    WHERE record.record_length = field.record_length
        OR (record_index = 0 AND record.record_length > field.record_length)
)
SELECT
    layout,
    field_name,
    count(value) AS records,
    count(*) FILTER (value = '') AS blank_values,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(nullif(value, '')))::INT AS max_length,
    min(nullif(value, '')) AS min_value,
    max(nullif(value, '')) AS max_value
FROM record_layouts
LEFT JOIN applied USING (layout, field_name)
GROUP BY layout, field_name
