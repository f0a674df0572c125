-- Each book as text, one character per byte, and as a list of records.
WITH decoded AS (
    SELECT *, ('"' || replace(content::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$' AS text FROM book_files
)
SELECT *, CASE WHEN text = '' THEN [] ELSE string_split(regexp_replace(text, '\n\z', ''), chr(10)) END AS lines
FROM decoded
