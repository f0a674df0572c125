-- uses: book_texts, book_judgements, book_checksums
SELECT
    input_file,
    unnest(['BARE', 'PADDED']) AS variant,
    unnest([109, greatest(109, length(lines[2]))])::INT AS header_length,
    status,
    reason,
    if(status = 'ACCEPTED', book_checksums.entries, 0) AS entries,
    if(status = 'ACCEPTED', book_checksums.checksum, 0) AS checksum
FROM book_texts
JOIN book_judgements USING (input_file)
JOIN book_checksums USING (input_file)
WHERE length(lines[1]) >= 109 AND client_token IS NULL AND NOT v1_enabled
