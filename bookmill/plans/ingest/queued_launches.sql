-- Each launch once, with the client token of its file's name.
SELECT DISTINCT
    *,
    CASE
        WHEN strpos(original_name, '_') BETWEEN 2 AND length(original_name) - 5 AND ends_with(original_name, '.txt')
        THEN split_part(original_name, '_', 1)
    END AS client_token
FROM arrivals
