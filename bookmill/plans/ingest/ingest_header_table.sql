-- uses: decided_launches, header_parse
WITH candidates AS (
    SELECT arrival_id, launch_id, client_token, header_parse.*
    FROM decided_launches
    JOIN header_parse USING (input_file)
    WHERE status = 'ACCEPTED'
    UNION ALL BY NAME
    FROM tx_header
)
SELECT
    arrival_id,
    coalesce(max(candidates.id) OVER arrival, md5('tx_header|' || arrival_id)::UUID::VARCHAR) AS id,
    msg_id_raw, msg_id, created_ts, tx_count, initg_pty, business_date, client_token, layout_version,
    coalesce(max(version) OVER arrival, 0) AS version,
    count(candidates.id) OVER arrival = 0 AS is_new
FROM candidates
WINDOW arrival AS (PARTITION BY arrival_id)
QUALIFY launch_id IS NOT DISTINCT FROM max(launch_id) OVER arrival
