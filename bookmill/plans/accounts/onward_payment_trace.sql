WITH RECURSIVE transfers AS (FROM tx_entry WHERE amount > 0 AND debtor_account != '' AND creditor_account != ''),
source AS (SELECT debtor_account FROM transfers GROUP BY ALL ORDER BY count(*) DESC, debtor_account LIMIT 1),
-- The earliest arrival by chains of each length. No useful chain is longer than there are paying accounts.
chains (account, hops, reached_at) AS (
    SELECT debtor_account, 0, '-infinity'::TIMESTAMPTZ FROM source
    UNION ALL
    SELECT creditor_account, hops + 1, min(created_at)
    FROM chains
    JOIN transfers ON debtor_account = account AND created_at >= reached_at
    WHERE hops < (SELECT count(DISTINCT debtor_account) FROM transfers)
    GROUP BY ALL
)
SELECT account, (FROM source) AS source_account, min(hops) AS hops, min(reached_at) AS first_reached_at
FROM chains
WHERE account != (FROM source)
GROUP BY account
