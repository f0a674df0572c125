-- uses: decided_launches, detail_parse
WITH candidates AS (
    SELECT arrival_id, launch_id, detail_parse.*
    FROM decided_launches
    JOIN detail_parse USING (input_file)
    WHERE status = 'ACCEPTED'
    UNION ALL BY NAME
    FROM tx_entry
)
SELECT
    arrival_id,
    sequence,
    coalesce(max(id) OVER entry, md5(concat_ws('|', 'tx_entry', arrival_id, sequence))::UUID::VARCHAR) AS id,
    record_type, e2e_raw, e2e, creditor_account, contract_ref, currency, amount_raw, amount,
    branch_code, debtor_name, debtor_account, acc_type_seq, mandate_ref, content_hash,
    coalesce(max(version) OVER entry, 0) AS version,
    launch_id
FROM candidates
WINDOW entry AS (PARTITION BY arrival_id, sequence)
QUALIFY launch_id IS NOT DISTINCT FROM max(launch_id) OVER entry
