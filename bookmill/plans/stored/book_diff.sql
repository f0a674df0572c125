WITH pairs AS (
    SELECT
        arrival_id AS new_arrival,
        lag(arrival_id) OVER (PARTITION BY initg_pty, msg_id ORDER BY created_at, arrival_id) AS old_arrival
    FROM tx_header
    QUALIFY old_arrival IS NOT NULL
),
cells AS (
    FROM (SELECT * EXCLUDE (id, version, created_at, updated_at) REPLACE (amount::VARCHAR AS amount) FROM tx_entry)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (arrival_id, sequence))))
),
matched AS (
    SELECT
        new_arrival,
        sequence,
        name,
        old_arrival,
        CASE WHEN old.name IS NULL THEN 'ADDED' WHEN new.name IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS kind,
        old.value AS old_value,
        new.value AS new_value
    FROM (FROM pairs JOIN cells ON arrival_id = old_arrival) AS old
    FULL JOIN (FROM pairs JOIN cells ON arrival_id = new_arrival) AS new
        USING (new_arrival, old_arrival, sequence, name)
)
SELECT * RENAME (name AS column_name) FROM matched WHERE kind = 'CHANGED' AND old_value IS DISTINCT FROM new_value
UNION
SELECT new_arrival, sequence, '*', old_arrival, kind, NULL, NULL FROM matched WHERE kind != 'CHANGED'
