-- Containment from a join of all shingles. Of full case folding, only that of the sharp s is stated.
WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[^\x20\x09-\x0D[:punct:]]+') AS words,
        if(is_item, text, '') AS wording
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents)
),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT DISTINCT
        is_item,
        id,
        wording,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts
    JOIN widths ON NOT is_item OR width = least(len(words), 5)
),
items AS (SELECT *, count(*) OVER (PARTITION BY id, wording) AS size FROM shingles WHERE is_item)
SELECT
    found.id AS doc_id,
    items.id AS item_id,
    size::INTEGER AS item_shingles,
    count(*)::INTEGER AS shared_shingles,
    count(*) / size AS containment
FROM items
JOIN shingles AS found ON found.shingle = items.shingle AND NOT found.is_item
GROUP BY found.id, items.id, items.wording, size
HAVING 5 * count(*) >= 4 * size
