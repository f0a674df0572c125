WITH counting AS (
    SELECT
        *,
        content_hash IS NOT NULL
            AND row_number() OVER (PARTITION BY arrival_id, content_hash ORDER BY sequence) > 1 AS is_duplicate
    FROM tx_entry
    JOIN tx_header USING (arrival_id)
    WHERE sequence BETWEEN 1 AND tx_count
)
SELECT
    CASE grouping(initg_pty, business_date) WHEN 0 THEN 'DAY' WHEN 1 THEN 'CLIENT' ELSE 'CURRENCY' END AS level,
    currency,
    initg_pty,
    business_date,
    count(DISTINCT arrival_id) AS arrival_count,
    count(*) AS entries,
    count(*) FILTER (is_duplicate) AS duplicates,
    sum(amount)::DECIMAL(28, 2) AS gross_amount,
    sum(if(is_duplicate, 0, amount))::DECIMAL(28, 2) AS net_amount
FROM counting
GROUP BY currency, ROLLUP (initg_pty, business_date)
