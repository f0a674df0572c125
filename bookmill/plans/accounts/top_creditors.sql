SELECT
    initg_pty,
    currency,
    (row_number() OVER (PARTITION BY initg_pty, currency ORDER BY sum(amount) DESC, creditor_account))::INT AS place,
    creditor_account,
    count(*) AS entries,
    count(DISTINCT arrival_id) AS arrival_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY initg_pty, currency), 0) AS share
FROM tx_entry
JOIN tx_header USING (arrival_id)
WHERE creditor_account != ''
GROUP BY initg_pty, currency, creditor_account
QUALIFY place <= 10
