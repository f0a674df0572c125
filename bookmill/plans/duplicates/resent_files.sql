-- uses: book_texts
SELECT
    input_file,
    first(input_file) OVER copies AS first_file,
    (row_number() OVER copies)::INT AS copy_no,
    len(lines) - 1 AS details,
    content = first(content) OVER copies AS same_bytes
FROM book_texts
WHERE len(lines) > 1
WINDOW copies AS (PARTITION BY lines[2:] ORDER BY landed_at, input_file)
QUALIFY copy_no > 1
