WITH payments AS (
    SELECT
        initg_pty,
        contract_ref,
        creditor_account,
        tx_entry.created_at,
        row_number() OVER in_order AS payment_no,
        lag(creditor_account) OVER in_order AS previous_account,
        count(*) OVER (PARTITION BY initg_pty, contract_ref) AS total
    FROM tx_entry
    JOIN tx_header USING (arrival_id)
    WHERE contract_ref != '' AND creditor_account != ''
    WINDOW in_order AS (PARTITION BY initg_pty, contract_ref ORDER BY tx_entry.created_at, arrival_id, sequence)
)
SELECT
    initg_pty,
    contract_ref,
    (row_number() OVER periods)::INT AS period_no,
    creditor_account,
    previous_account,
    created_at AS valid_from,
    lead(created_at) OVER periods AS valid_to,
    coalesce(lead(payment_no) OVER periods, total + 1) - payment_no AS entries
FROM payments
WHERE creditor_account IS DISTINCT FROM previous_account
WINDOW periods AS (PARTITION BY initg_pty, contract_ref ORDER BY payment_no)
