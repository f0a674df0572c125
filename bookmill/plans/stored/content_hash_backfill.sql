-- uses: padding
WITH entries AS (SELECT * RENAME (content_hash AS stored_hash), (FROM padding) AS pad FROM tx_entry)
SELECT
    arrival_id,
    sequence,
    sha256(concat(
        trim(creditor_account, pad), '|', trim(debtor_account, pad), '|', trim(branch_code, pad), '|',
        amount_raw, '|', currency, '|', trim(contract_ref, pad)
    )) AS content_hash,
    CASE WHEN stored_hash IS NULL THEN 'FILLED' WHEN stored_hash = content_hash THEN 'KEPT' ELSE 'REPLACED' END
        AS action
FROM entries
