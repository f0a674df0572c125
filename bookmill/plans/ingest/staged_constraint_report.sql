WITH writes AS (
    SELECT *, row_number() OVER (PARTITION BY arrival_id, sequence ORDER BY write_id) AS use_of_key
    FROM (SELECT DISTINCT * FROM staged_entries)
),
checks (column_name, rule, offenders) AS (
    SELECT 'arrival_id', 'NOT_NULL', list(write_id) FROM writes WHERE arrival_id IS NULL
    UNION ALL SELECT 'sequence', 'NOT_NULL', list(write_id) FROM writes WHERE sequence IS NULL
    UNION ALL SELECT 'record_type', 'NOT_NULL', list(write_id) FROM writes WHERE record_type IS NULL
    UNION ALL SELECT 'e2e_raw', 'NOT_NULL', list(write_id) FROM writes WHERE e2e_raw IS NULL
    UNION ALL SELECT 'e2e', 'NOT_NULL', list(write_id) FROM writes WHERE e2e IS NULL
    UNION ALL SELECT 'creditor_account', 'NOT_NULL', list(write_id) FROM writes WHERE creditor_account IS NULL
    UNION ALL SELECT 'currency', 'NOT_NULL', list(write_id) FROM writes WHERE currency IS NULL
    UNION ALL SELECT 'amount_raw', 'NOT_NULL', list(write_id) FROM writes WHERE amount_raw IS NULL
    UNION ALL SELECT 'amount', 'NOT_NULL', list(write_id) FROM writes WHERE amount IS NULL
    UNION ALL SELECT 'record_type', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(record_type) > 2
    UNION ALL SELECT 'e2e_raw', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(e2e_raw) > 35
    UNION ALL SELECT 'e2e', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(e2e) > 35
    UNION ALL SELECT 'creditor_account', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(creditor_account) > 23
    UNION ALL SELECT 'contract_ref', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(contract_ref) > 14
    UNION ALL SELECT 'currency', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(currency) > 3
    UNION ALL SELECT 'amount_raw', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(amount_raw) > 15
    UNION ALL SELECT 'branch_code', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(branch_code) > 11
    UNION ALL SELECT 'debtor_name', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(debtor_name) > 35
    UNION ALL SELECT 'debtor_account', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(debtor_account) > 23
    UNION ALL SELECT 'acc_type_seq', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(acc_type_seq) > 8
    UNION ALL SELECT 'mandate_ref', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(mandate_ref) > 35
    UNION ALL SELECT 'content_hash', 'MAX_LENGTH', list(write_id) FROM writes WHERE length(content_hash) > 64
    UNION ALL SELECT 'arrival_id,sequence', 'UNIQUE', list(write_id) FROM writes
        WHERE use_of_key > 1 AND arrival_id IS NOT NULL AND sequence IS NOT NULL
)
SELECT
    column_name,
    rule,
    (SELECT count(*) FROM writes) AS checked,
    coalesce(len(offenders), 0) AS violations,
    list_min(offenders) AS first_write_id
FROM checks
