WITH favourites AS (
    SELECT species, first(reserve_id ORDER BY n DESC, reserve_id) AS best_reserve_id
    FROM (SELECT species, reserve_id, count(*) AS n FROM reserve_sightings WHERE located GROUP BY ALL)
    GROUP BY ALL
)
SELECT species, species IN (SELECT scientific_name FROM species_statuses) AS threatened,
    count(DISTINCT record_id) AS sightings, count(DISTINCT containment.record_id) AS inside_sightings,
    inside_sightings / count(DISTINCT record_id) AS inside_share, count(DISTINCT reserve_id) AS reserve_count,
    best_reserve_id
FROM sightings LEFT JOIN containment USING (record_id) LEFT JOIN favourites USING (species)
WHERE located AND species IS NOT NULL
GROUP BY species, best_reserve_id
