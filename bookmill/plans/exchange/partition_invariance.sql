-- uses: book_checksums
SELECT input_file, unnest([1, 5]) AS ranges, entries, checksum, 0::BIGINT AS unmatched FROM book_checksums
