-- uses: padding
WITH text_columns AS (
    SELECT 'tx_header' AS table_name, column_name FROM (DESCRIBE tx_header) WHERE column_type = 'VARCHAR'
    UNION ALL
    SELECT 'tx_entry', column_name FROM (DESCRIBE tx_entry) WHERE column_type = 'VARCHAR'
),
cells AS (
    SELECT 'tx_header' AS table_name, *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tx_header) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tx_entry', *, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tx_entry) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(present) AS row_count,
    count(present) - count(value) AS null_values,
    count(*) FILTER (trim(value, (FROM padding)) = '') AS blank_values,
    count(*) FILTER (trim(value, (FROM padding)) != value) AS padded_values,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length
FROM text_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
