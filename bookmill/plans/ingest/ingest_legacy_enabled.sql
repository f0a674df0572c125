-- uses: judged_launches, header_parse, detail_parse
WITH completing AS (
    FROM judged_launches
    WHERE v1_enabled AND status != 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY arrival_id, attempt ORDER BY launch_id) = 1
)
SELECT
    arrival_id, sequence, launch_id, layout_version,
    e2e, debtor_account, amount, acc_type_seq, mandate_ref, content_hash
FROM completing
JOIN header_parse USING (input_file)
JOIN detail_parse USING (input_file)
WHERE status = 'ACCEPTED'
QUALIFY launch_id = max(launch_id) OVER (PARTITION BY arrival_id, sequence)
