WITH entries AS (
    SELECT
        *,
        CASE WHEN amount_raw SIMILAR TO '[0-9]{15}' THEN amount_raw::BIGINT END AS digits,
        (amount::DECIMAL(28, 2) * 100)::BIGINT AS cents,
        list_position([digits * 100, digits * 10, digits, (digits + 5) // 10, (digits + 50) // 100], cents) - 1
            AS implied_scale
    FROM tx_entry
)
SELECT
    arrival_id,
    sequence,
    CASE WHEN digits IS NULL THEN 'BAD_DIGITS' WHEN implied_scale IS NULL THEN 'MISMATCH' ELSE 'OTHER_SCALE' END
        AS problem,
    amount_raw,
    amount,
    (digits * 0.01)::DECIMAL(18, 2) AS expected_amount,
    implied_scale
FROM entries
WHERE digits IS DISTINCT FROM cents
