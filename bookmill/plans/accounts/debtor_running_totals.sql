SELECT
    arrival_id,
    sequence,
    debtor_account,
    currency,
    row_number() OVER in_order AS payment_no,
    (sum(amount) OVER in_order)::DECIMAL(28, 2) AS running_amount,
    (sum(amount) OVER last_day)::DECIMAL(28, 2) AS day_amount
FROM tx_entry
WHERE debtor_account != ''
WINDOW
    in_order AS (PARTITION BY debtor_account, currency ORDER BY created_at, arrival_id, sequence),
    last_day AS (PARTITION BY debtor_account, currency ORDER BY epoch_us(created_at) RANGE 86399999999 PRECEDING)
