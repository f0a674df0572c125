-- uses: detail_parse
SELECT
    input_file,
    count(sequence) AS entries,
    coalesce(sum(('0x' || sha256(sequence || '|' || e2e || '|' || content_hash)[1:8])::BIGINT), 0)::BIGINT AS checksum
FROM book_files
LEFT JOIN detail_parse USING (input_file)
GROUP BY input_file
