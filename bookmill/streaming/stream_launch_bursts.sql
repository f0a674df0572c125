-- uses: queued_launches
WITH paused AS (
    SELECT
        *,
        requested_at > lag(requested_at) OVER (PARTITION BY client_token ORDER BY requested_at) + INTERVAL 30 MINUTES
            AS starts_burst
    FROM queued_launches
    WHERE client_token IS NOT NULL
)
SELECT
    client_token AS client,
    min(requested_at) AS first_at,
    max(requested_at) AS last_at,
    count(*) AS launches,
    count(DISTINCT arrival_id) AS arrival_count
FROM (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY client_token ORDER BY requested_at) AS burst
    FROM paused
)
GROUP BY client_token, burst
