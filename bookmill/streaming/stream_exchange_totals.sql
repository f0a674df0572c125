-- uses: book_texts, detail_parse
SELECT
    date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    client_dir,
    count(*) AS files,
    count(*) FILTER (text = '') AS empty_files,
    sum(length(text))::BIGINT AS size_bytes,
    sum(len(lines[2:]))::BIGINT AS details,
    coalesce(sum(readable), 0)::BIGINT AS readable_details,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS control_total
FROM book_texts
LEFT JOIN (SELECT input_file, count(amount) AS readable, sum(amount) AS total FROM detail_parse GROUP BY ALL)
    USING (input_file)
GROUP BY ALL
