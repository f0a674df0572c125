SELECT
    CASE
        WHEN tx_header.id IS NULL THEN 'NO_HEADER'
        WHEN business_date >= '1900' AND strftime(try_strptime(business_date, '%Y%m%d'), '%Y%m%d') = business_date
            AND business_date SIMILAR TO '[0-9]{8}' THEN business_date
        ELSE 'INVALID'
    END AS date_key,
    currency,
    count(*) AS entries,
    count(DISTINCT arrival_id) AS arrival_count,
    count(DISTINCT initg_pty) AS client_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM tx_entry
LEFT JOIN tx_header USING (arrival_id)
GROUP BY ALL
