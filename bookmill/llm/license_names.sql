-- The places of license_labels where a licence is named outright.
WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
named AS (
    SELECT
        doc_id,
        place,
        CASE word || ' ' || lead(word) OVER along
            WHEN 'apache license' THEN 'apache'
            WHEN 'cc by' THEN 'cc-by'
            WHEN 'mit license' THEN 'mit'
            WHEN 'gnu general'
                THEN if(lead(word, 2) OVER along = 'public' AND lead(word, 3) OVER along = 'license', 'gpl', NULL)
        END AS label
    FROM places
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN named USING (doc_id)
GROUP BY doc_id, n_words
