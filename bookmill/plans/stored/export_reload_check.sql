-- An entry comes back intact if it keeps its sequence and each value is exactly what parsing its field would give.
-- uses: padding, content_hash_backfill, amount_reconciliation
WITH entries AS (
    SELECT
        *,
        (FROM padding) AS pad,
        row_number() OVER (PARTITION BY arrival_id ORDER BY sequence) AS place,
        [creditor_account, contract_ref, branch_code, debtor_name, debtor_account, coalesce(mandate_ref, '')] AS texts
    FROM tx_entry
),
checked AS (
    SELECT
        arrival_id,
        entries.amount_raw NOT SIMILAR TO '[0-9]{15}' AS bad_amount,
        sequence = place AND action = 'KEPT' AND problem IS NULL
            AND length(record_type) = 2 AND length(currency) = 3
            AND length(e2e_raw) = 35 AND e2e = trim(e2e_raw, pad)
            AND list_count(texts) = 6
            AND texts = [trim(left(texts[i], [23, 14, 11, 35, 23, 35][i]), pad) FOR i IN range(1, 7)]
            AND if(layout_version = 1, acc_type_seq IS NULL, length(acc_type_seq) = 8)
            AND (mandate_ref IS NULL OR (layout_version = 3 AND mandate_ref != ''))
            AND NOT regexp_matches(
                concat(record_type, e2e_raw, currency, acc_type_seq, array_to_string(texts, '')),
                '[^\x00-\x09\x0B-\xFF]'
            ) AS is_intact
    FROM entries
    JOIN tx_header USING (arrival_id)
    JOIN content_hash_backfill USING (arrival_id, sequence)
    LEFT JOIN amount_reconciliation USING (arrival_id, sequence)
),
books AS (
    SELECT
        arrival_id,
        count(bad_amount) AS exported,
        CASE
            WHEN version_text NOT SIMILAR TO '[+-]?[0-9]+' THEN 'bad_version'
            WHEN version_text::INT = 1 THEN 'legacy_layout'
            WHEN layout_version = 1 AND exported > 0 THEN 'legacy_details'
            WHEN bool_or(bad_amount) THEN 'bad_amount'
        END AS fault,
        count(*) FILTER (is_intact) AS unchanged
    FROM (SELECT *, trim(replace(msg_id_raw, chr(10), '?')[21:22], (FROM padding)) AS version_text FROM tx_header)
    LEFT JOIN checked USING (arrival_id)
    GROUP BY arrival_id, layout_version, version_text
)
SELECT
    arrival_id,
    CASE WHEN fault IS NULL THEN 'ACCEPTED' WHEN fault = 'legacy_layout' THEN 'FILE_FATAL' ELSE 'FAILED' END AS status,
    fault,
    exported,
    if(fault IS NULL, unchanged, 0) AS intact
FROM books
