-- The host, path and rule of url_verdicts, with the rule's verdict.
WITH rules(rule_verdict, rule_host, rule_path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
located AS (
    SELECT
        page_id,
        regexp_extract(coalesce(url, ''), '://([^?#]*)', 1) AS rest,
        translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        substr(rest, length(host) + 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, rule_verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
