-- uses: valid_writes
WITH states AS (
    SELECT
        write_id,
        arrival_id,
        sequence,
        amount::DECIMAL(28, 2) AS money,
        to_json(struct_pack(
            record_type, e2e_raw, e2e, creditor_account, contract_ref, currency, amount_raw, amount,
            branch_code, debtor_name, debtor_account, acc_type_seq, mandate_ref, content_hash
        )) AS new
    FROM (FROM valid_writes UNION ALL BY NAME FROM tx_entry)
),
chained AS (
    SELECT *, lag(new) OVER history AS old, money - lag(money, 1, 0) OVER history AS delta
    FROM states
    WINDOW history AS (PARTITION BY arrival_id, sequence ORDER BY write_id NULLS FIRST)
),
compared AS (
    SELECT
        *,
        [
            name FOR name IN json_keys(new)
            IF if(name = 'amount', delta != 0, (new ->> name) IS DISTINCT FROM (old ->> name))
        ] AS changed
    FROM chained
    WHERE write_id IS NOT NULL
)
SELECT
    write_id,
    arrival_id,
    sequence,
    CASE WHEN old IS NULL THEN 'INSERT' WHEN changed = [] THEN 'REPLAY' ELSE 'CHANGE' END AS kind,
    if(kind = 'CHANGE', array_to_string(list_sort(changed), ','), NULL) AS changed_columns,
    delta::DECIMAL(28, 2) AS amount_delta
FROM compared
