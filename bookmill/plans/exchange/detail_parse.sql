-- uses: book_record_scan, padding
WITH details AS (SELECT *, (FROM padding) AS pad FROM book_record_scan WHERE layout IN ('V1', 'V2', 'V3'))
SELECT
    input_file,
    record_index::INT AS sequence,
    layout,
    record_text[1:2] AS record_type,
    record_text[3:37] AS e2e_raw,
    trim(e2e_raw, pad) AS e2e,
    trim(record_text[38:60], pad) AS creditor_account,
    trim(record_text[61:74], pad) AS contract_ref,
    record_text[75:77] AS currency,
    record_text[78:92] AS amount_raw,
    CASE
        WHEN amount_raw SIMILAR TO '[0-9]{15}' THEN (amount_raw[1:13] || '.' || amount_raw[14:15])::DECIMAL(18, 2)
    END AS amount,
    trim(record_text[93:103], pad) AS branch_code,
    trim(record_text[104:138], pad) AS debtor_name,
    trim(record_text[139:161], pad) AS debtor_account,
    CASE WHEN layout != 'V1' THEN record_text[162:169] END AS acc_type_seq,
    CASE WHEN layout = 'V3' THEN nullif(trim(record_text[170:204], pad), '') END AS mandate_ref,
    sha256(concat_ws('|', creditor_account, debtor_account, branch_code, amount_raw, currency, contract_ref))
        AS content_hash
FROM details
