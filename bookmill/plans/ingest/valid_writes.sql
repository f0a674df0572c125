-- Each staged write that the entry table can take, once.
SELECT DISTINCT * EXCLUDE (staged_at)
FROM staged_entries
WHERE arrival_id IS NOT NULL
    AND sequence IS NOT NULL
    AND record_type IS NOT NULL
    AND e2e_raw IS NOT NULL
    AND e2e IS NOT NULL
    AND creditor_account IS NOT NULL
    AND currency IS NOT NULL
    AND amount_raw IS NOT NULL
    AND amount IS NOT NULL
    AND length(coalesce(record_type, '')) <= 2
    AND length(coalesce(e2e_raw, '')) <= 35
    AND length(coalesce(e2e, '')) <= 35
    AND length(coalesce(creditor_account, '')) <= 23
    AND length(coalesce(contract_ref, '')) <= 14
    AND length(coalesce(currency, '')) <= 3
    AND length(coalesce(amount_raw, '')) <= 15
    AND length(coalesce(branch_code, '')) <= 11
    AND length(coalesce(debtor_name, '')) <= 35
    AND length(coalesce(debtor_account, '')) <= 23
    AND length(coalesce(acc_type_seq, '')) <= 8
    AND length(coalesce(mandate_ref, '')) <= 35
    AND length(coalesce(content_hash, '')) <= 64
