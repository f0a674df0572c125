-- uses: valid_writes
WITH winners AS (FROM valid_writes QUALIFY write_id = max(write_id) OVER (PARTITION BY arrival_id, sequence)),
replays AS (
    SELECT * EXCLUDE (write_id) FROM winners
    INTERSECT
    SELECT * EXCLUDE (id, version, created_at, updated_at) FROM tx_entry
),
merged AS (
    SELECT
        winners.*,
        coalesce(tx_entry.id, md5(concat_ws('|', 'tx_entry', arrival_id, sequence))::UUID::VARCHAR) AS id,
        coalesce(version, 0) AS version,
        CASE WHEN tx_entry.id IS NULL THEN 'INSERTED' WHEN replays.e2e IS NULL THEN 'UPDATED' ELSE 'UNCHANGED' END
            AS action
    FROM winners
    LEFT JOIN tx_entry USING (arrival_id, sequence)
    LEFT JOIN replays USING (arrival_id, sequence)
    UNION ALL BY NAME
    SELECT *, 'KEPT' AS action FROM tx_entry ANTI JOIN winners USING (arrival_id, sequence)
)
SELECT
    arrival_id, sequence, id,
    record_type, e2e_raw, e2e, creditor_account, contract_ref, currency, amount_raw, amount,
    branch_code, debtor_name, debtor_account, acc_type_seq, mandate_ref, content_hash,
    version, write_id, action
FROM merged
