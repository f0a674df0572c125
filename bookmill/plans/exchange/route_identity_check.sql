-- uses: header_parse, book_record_scan
WITH books AS (SELECT input_file, route, client_dir, msg_id_raw FROM book_files JOIN header_parse USING (input_file)),
twins AS (
    SELECT collections.input_file AS collections_file, min(payments.input_file) AS payments_file
    FROM books AS collections
    JOIN books AS payments USING (client_dir, msg_id_raw)
    WHERE collections.route = 'collections' AND payments.route = 'payments'
    GROUP BY ALL
),
details AS (
    SELECT
        input_file,
        record_index,
        [record_text[1:60], record_text[75:77], record_text[93:169]] AS shared,
        record_text[78:92] AS amount
    FROM book_record_scan
    WHERE layout IN ('V1', 'V2', 'V3')
),
matched AS (
    SELECT collections_file, record_index, c.shared AS c_shared, p.shared AS p_shared, c.amount != p.amount AS other
    FROM (FROM twins JOIN details ON input_file = collections_file) AS c
    FULL JOIN (FROM twins JOIN details ON input_file = payments_file) AS p USING (collections_file, record_index)
)
SELECT
    collections_file,
    payments_file,
    count(other) AS compared,
    count(*) FILTER (c_shared != p_shared) AS differing,
    (min(record_index) FILTER (c_shared != p_shared))::INT AS first_differing,
    count(p_shared) FILTER (c_shared IS NULL) AS only_payments,
    count(c_shared) FILTER (p_shared IS NULL) AS only_collections,
    count(*) FILTER (other) AS other_amounts
FROM twins
LEFT JOIN matched USING (collections_file)
GROUP BY collections_file, payments_file
