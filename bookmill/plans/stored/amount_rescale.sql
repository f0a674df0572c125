WITH entries AS (
    SELECT arrival_id, sequence, amount_raw SIMILAR TO '[0-9]{15}' AS parsed, amount AS old_amount, amount_raw
    FROM tx_entry
)
SELECT
    * EXCLUDE (amount_raw),
    CASE WHEN parsed THEN ((amount_raw::BIGINT + 5) // 10 * 0.01)::DECIMAL(18, 2) ELSE old_amount END AS amount,
    amount != old_amount AS changed
FROM entries
