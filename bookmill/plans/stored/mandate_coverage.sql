SELECT
    arrival_id,
    layout_version,
    count(*) AS entries,
    count(mandate_ref) AS with_mandate,
    count(*) FILTER (mandate_ref IS NULL) AS without_mandate,
    count(DISTINCT mandate_ref) AS distinct_mandates,
    with_mandate / entries AS coverage,
    with_mandate > 0 AND layout_version IS NOT NULL AND layout_version != 3 AS unexpected
FROM tx_entry
LEFT JOIN tx_header USING (arrival_id)
GROUP BY arrival_id, layout_version
