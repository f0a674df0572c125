-- uses: book_record_scan, padding
WITH fields AS (
    SELECT
        input_file,
        record_index::INT AS sequence,
        unnest([
            'record_type', 'end_to_end', 'creditor_account', 'contract_ref', 'currency', 'amount',
            'branch_code', 'debtor_name', 'debtor_account', 'acc_type_seq', 'mandate_ref'
        ]) AS field_name,
        unnest([0, 2, 37, 60, 74, 77, 92, 103, 138, 161, 169]) AS start_pos,
        unnest([2, 37, 60, 74, 77, 92, 103, 138, 161, 169, 204]) AS end_pos,
        record_text
    FROM book_record_scan
    WHERE layout IN ('V1', 'V2', 'V3')
),
coded AS (
    SELECT
        *,
        record_text[start_pos + 1:end_pos] AS raw,
        [unicode(raw[i]) FOR i IN range(1, length(raw) + 1)] AS codes
    FROM fields
),
flagged AS (SELECT *, [code NOT BETWEEN 32 AND 126 FOR code IN codes] AS is_odd FROM coded)
SELECT
    input_file,
    sequence,
    field_name,
    len([odd FOR odd IN is_odd IF odd])::INT AS odd_bytes,
    (start_pos + list_position(is_odd, true) - 1)::INT AS first_offset,
    array_to_string([printf('%02X', code) FOR code IN codes], '') AS field_hex,
    trim(raw, (FROM padding)) AS field_text
FROM flagged
WHERE list_contains(is_odd, true)
