WITH lines AS (
    SELECT
        input_file,
        generate_subscripts(string_split(csv_text, chr(10)), 1)::INT AS csv_line,
        regexp_replace(unnest(string_split(csv_text, chr(10))), '\r\z', '') AS line
    FROM book_manifests
),
checked AS (
    SELECT
        *,
        string_split(line, ',') AS raw,
        len(raw) = 23
            AND concat_ws(',', raw[2], raw[4], raw[5], raw[11], raw[12])
                SIMILAR TO '\d{0,9},\d{0,9},\d{1,9},\d{0,18},\d{0,9}'
            AND raw[10] SIMILAR TO '(\d{1,16}(\.\d\d?)?)?'
            AND raw[14] SIMILAR TO '(\d{1,16}(\.\d\d?)?)?' AS well_formed
    FROM lines
    WHERE csv_line > 1 AND line != ''
)
SELECT
    input_file,
    csv_line,
    well_formed,
    if(well_formed, NULL, line) AS bad_line,
    f[1] AS file_name,
    f[2]::INT AS layout_version,
    f[3] AS flow,
    f[4]::INT AS line_no,
    f[5]::INT AS detail_seq,
    f[6] AS e2e_ref,
    f[7] AS creditor_account,
    f[8] AS product_code,
    f[9] AS currency,
    f[10]::DECIMAL(18, 2) AS amount,
    f[11]::BIGINT AS amount_minor,
    f[12]::INT AS amount_scale,
    f[13] AS cap_type,
    f[14]::DECIMAL(18, 2) AS cap_value,
    f[15] AS contract_ref,
    f[16] AS mandate_ref,
    f[17] AS mandate_status,
    f[18] AS mandate_max,
    f[19] AS fault,
    f[20] AS expected_outcome,
    f[21] AS accounts_fpr,
    f[22] AS mandates_fpr,
    f[23] AS toolkit_version
FROM (SELECT *, if(well_formed, [nullif(value, '') FOR value IN raw], NULL) AS f FROM checked)
