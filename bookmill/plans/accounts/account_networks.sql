WITH RECURSIVE payments AS (FROM tx_entry WHERE debtor_account != '' AND creditor_account != ''),
links (here, there) AS (
    SELECT debtor_account, creditor_account FROM payments UNION SELECT creditor_account, debtor_account FROM payments
),
-- Only an account without a smaller neighbour can be the smallest of its network.
reached (origin, account) AS (
    SELECT here, here FROM links GROUP BY here HAVING here <= min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = account WHERE there > origin
),
members AS (SELECT account, min(origin) AS network_id FROM reached GROUP BY account)
SELECT
    account,
    network_id,
    count(*) OVER network AS network_accounts,
    (sum(paid) OVER network)::BIGINT AS network_entries
FROM members
LEFT JOIN (SELECT debtor_account AS account, count(*) AS paid FROM payments GROUP BY ALL) USING (account)
WINDOW network AS (PARTITION BY network_id)
