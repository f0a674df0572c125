-- uses: staged_entry_upsert
SELECT
    arrival_id, sequence, write_id, e2e, creditor_account, amount, mandate_ref, content_hash,
    action = 'INSERTED' AS is_new
FROM staged_entry_upsert
