-- uses: book_record_scan, padding
WITH headers AS (
    SELECT
        *,
        (FROM padding) AS pad,
        trim(record_text[25:26], (FROM padding)) AS version_text,
        trim(record_text[53:66], (FROM padding)) AS count_text
    FROM book_record_scan
    WHERE layout = 'HEADER'
)
SELECT
    input_file,
    record_length AS header_length,
    record_text[5:26] AS msg_id_raw,
    trim(msg_id_raw, pad) AS msg_id,
    record_text[11:24] AS created_ts,
    if(version_text SIMILAR TO '[+-]?[0-9]+', try_cast(version_text AS INT), NULL) AS layout_version,
    if(count_text SIMILAR TO '[+-]?[0-9]+', try_cast(count_text AS INT), NULL) AS tx_count,
    trim(record_text[67:101], pad) AS initg_pty,
    record_text[102:109] AS business_date,
    CASE
        WHEN business_date SIMILAR TO '[0-9]{8}' AND business_date >= '1900'
        THEN try_strptime(business_date, '%Y%m%d')::DATE
    END AS business_day
FROM headers
