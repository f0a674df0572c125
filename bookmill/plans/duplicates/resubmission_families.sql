WITH RECURSIVE links AS (
    SELECT DISTINCT a.arrival_id AS here, b.arrival_id AS there
    FROM tx_entry AS a
    JOIN tx_entry AS b USING (e2e, content_hash)
    WHERE e2e != ''
),
reached (arrival_id, relative) AS (
    SELECT DISTINCT arrival_id, arrival_id FROM tx_entry
    UNION
    SELECT arrival_id, there FROM reached JOIN links ON here = relative
),
members AS (SELECT arrival_id, min(relative) AS family_id FROM reached GROUP BY arrival_id),
families AS (
    SELECT
        family_id,
        count(DISTINCT arrival_id) AS family_size,
        count(*) AS family_entries,
        count(DISTINCT (e2e, content_hash)) FILTER (e2e != '' AND content_hash IS NOT NULL) AS family_payments
    FROM members
    JOIN tx_entry USING (arrival_id)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
