-- uses: judged_launches, header_parse, detail_parse
WITH chosen AS (
    SELECT arrival_id, launch_id, client_token, header_parse.*
    FROM judged_launches
    JOIN header_parse USING (input_file)
    SEMI JOIN tx_header USING (arrival_id)
    WHERE status = 'ACCEPTED' AND NOT v1_enabled
    QUALIFY launch_id = max(launch_id) OVER (PARTITION BY arrival_id)
),
sent AS (
    SELECT arrival_id, detail_parse.* EXCLUDE (input_file, layout) FROM chosen JOIN detail_parse USING (input_file)
),
stored AS (SELECT * EXCLUDE (id, version, created_at, updated_at) FROM tx_entry),
fates AS (
    SELECT
        arrival_id,
        CASE
            WHEN stored.sequence IS NULL THEN 'inserted'
            WHEN sent.sequence IS NULL THEN 'left_behind'
            WHEN sent IS DISTINCT FROM stored THEN 'changed'
            ELSE 'unchanged'
        END AS fate
    FROM sent
    FULL JOIN stored USING (arrival_id, sequence)
),
same_headers AS (
    SELECT arrival_id, msg_id_raw, msg_id, created_ts, tx_count, initg_pty, business_date, client_token, layout_version
    FROM chosen
    INTERSECT
    SELECT * EXCLUDE (id, version, created_at, updated_at) FROM tx_header
)
SELECT
    arrival_id,
    launch_id,
    arrival_id NOT IN (SELECT arrival_id FROM same_headers) AS header_changed,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'changed') AS changed,
    count(*) FILTER (fate = 'unchanged') AS unchanged,
    count(*) FILTER (fate = 'left_behind') AS left_behind
FROM chosen
LEFT JOIN fates USING (arrival_id)
GROUP BY arrival_id, launch_id
