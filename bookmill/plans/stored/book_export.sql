WITH details AS (
    SELECT
        arrival_id,
        list(
            rpad(record_type, 2, ' ') || rpad(e2e_raw, 35, ' ') || rpad(creditor_account, 23, ' ')
            || rpad(coalesce(contract_ref, ''), 14, ' ') || rpad(currency, 3, ' ') || rpad(amount_raw, 15, ' ')
            || rpad(coalesce(branch_code, ''), 11, ' ') || rpad(coalesce(debtor_name, ''), 35, ' ')
            || rpad(coalesce(debtor_account, ''), 23, ' ') || rpad(coalesce(acc_type_seq, ''), 8, ' ')
            || rpad(coalesce(mandate_ref, ''), 35, ' ')
            ORDER BY sequence
        ) AS lines
    FROM tx_entry
    GROUP BY arrival_id
),
books AS (
    SELECT
        arrival_id,
        list_prepend(
            '0000' || rpad(msg_id_raw, 22, ' ') || repeat(' ', 26) || printf('%014d', coalesce(len(lines), 0))
                || rpad(initg_pty, 35, ' ') || rpad(business_date, 8, ' '),
            [left(line, CASE layout_version WHEN 1 THEN 161 WHEN 3 THEN 204 ELSE 169 END) FOR line IN lines]
        ) AS texts
    FROM tx_header
    LEFT JOIN details USING (arrival_id)
),
encoded AS (
    SELECT
        arrival_id,
        len(texts) AS records,
        unhex(array_to_string([
            array_to_string([
                printf('%02X', if(unicode(c) = 10 OR unicode(c) > 255, 63, unicode(c)))
                FOR c IN regexp_extract_all(text, '(?s).')
            ], '') || '0A'
            FOR text IN texts
        ], '')) AS content
    FROM books
)
SELECT arrival_id, records, octet_length(content) AS size_bytes, sha256(content) AS file_sha256 FROM encoded
