-- uses: manifest_load, detail_parse, padding
WITH listed AS (
    SELECT
        input_file, detail_seq AS sequence, [e2e_ref, creditor_account, contract_ref, currency, amount::VARCHAR] AS m
    FROM manifest_load
    WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY input_file, detail_seq ORDER BY csv_line) = 1
),
sent AS (
    SELECT input_file, sequence, [e2e, creditor_account, contract_ref, currency, amount::VARCHAR] AS b
    FROM detail_parse
    SEMI JOIN book_manifests USING (input_file)
),
compared AS (
    SELECT
        input_file,
        sequence,
        unnest(['e2e', 'creditor_account', 'contract_ref', 'currency', 'amount']) AS finding,
        trim(unnest(m), (FROM padding)) AS manifest_value,
        trim(unnest(b), (FROM padding)) AS book_value
    FROM listed
    JOIN sent USING (input_file, sequence)
)
SELECT * REPLACE (nullif(manifest_value, '') AS manifest_value, nullif(book_value, '') AS book_value)
FROM compared
WHERE coalesce(manifest_value, '') != coalesce(book_value, '')
UNION ALL
SELECT input_file, sequence, 'ONLY_MANIFEST', NULL, NULL FROM listed ANTI JOIN sent USING (input_file, sequence)
UNION ALL
SELECT input_file, sequence, 'ONLY_BOOK', NULL, NULL FROM sent ANTI JOIN listed USING (input_file, sequence)
