WITH classes AS (
    SELECT reserve_id, class_label AS class_display, count(scientific_name) AS num_observations,
        count(DISTINCT scientific_name) AS num_species
    FROM reserve_sightings
    WHERE taxon_class IS NOT NULL AND NOT exotic_mammal
    GROUP BY ALL
)
SELECT * FROM classes
UNION ALL
SELECT reserve_id, 'Grand Total', coalesce(sum(num_observations), 0)::bigint, coalesce(sum(num_species), 0)::bigint
FROM reserves LEFT JOIN classes USING (reserve_id)
GROUP BY ALL
