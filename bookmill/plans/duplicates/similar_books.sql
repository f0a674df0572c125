WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY arrival_id) AS size
    FROM (SELECT DISTINCT arrival_id, content_hash FROM tx_entry WHERE content_hash IS NOT NULL)
)
SELECT
    a.arrival_id AS arrival_a,
    b.arrival_id AS arrival_b,
    count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM sets AS a
JOIN sets AS b ON a.content_hash = b.content_hash AND a.arrival_id < b.arrival_id
GROUP BY a.arrival_id, b.arrival_id, a.size, b.size
HAVING similarity >= 0.5
