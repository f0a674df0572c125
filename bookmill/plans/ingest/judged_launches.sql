-- Each launch with its verdict, once with the V1 gate closed and once with it open.
-- uses: queued_launches, book_judgements
SELECT launch.*, coalesce(status, 'FAILED') AS status, reason
FROM (SELECT *, unnest([false, true]) AS v1_enabled FROM queued_launches) AS launch
LEFT JOIN book_judgements AS judged
    ON launch.input_file = judged.input_file
    AND launch.v1_enabled = judged.v1_enabled
    AND launch.client_token IS NOT DISTINCT FROM judged.client_token
