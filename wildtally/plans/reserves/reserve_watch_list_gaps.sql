WITH checklists AS (
    SELECT reserve_id, unnest((SELECT list(DISTINCT taxon_name) FROM species_lists WHERE list_name = 'watch'))
        AS species
    FROM reserves
)
SELECT reserve_id, species, count(record_id) AS sightings, max(seen_on) AS last_date,
    CASE WHEN count(record_id) = 0 THEN 'never'
        WHEN last_date IS NULL THEN 'undated'
        WHEN last_date >= DATE '2026-02-28' THEN 'recent'
        ELSE 'lapsed'
    END AS finding
FROM checklists LEFT JOIN reserve_sightings USING (reserve_id, species)
GROUP BY 1, 2
