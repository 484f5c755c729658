WITH points AS MATERIALIZED (
    SELECT record_id, species, seen_at, radians(latitude) AS lat, radians(longitude) AS lon
    FROM sightings
    WHERE located AND seen_at IS NOT NULL
),
threatened AS (SELECT * FROM points WHERE species IN (SELECT scientific_name FROM species_statuses)),
introduced AS (
    SELECT * FROM points WHERE species IN (SELECT taxon_name FROM species_lists WHERE list_name = 'introduced_species')
),
closest AS (
    SELECT a.record_id, b.record_id AS nearest_id, b.species AS nearest_species,
        floor(0.5 + 2 * 6371000 * asin(sqrt(
            sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))::bigint
                AS distance_m
    FROM threatened a JOIN introduced b ON b.lat BETWEEN a.lat - 0.0002 AND a.lat + 0.0002
    WHERE a.record_id <> b.record_id AND b.seen_at BETWEEN a.seen_at - INTERVAL 365 DAY AND a.seen_at
        AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY distance_m, b.record_id) = 1
)
SELECT record_id, species, nearest_id, nearest_species, distance_m FROM threatened LEFT JOIN closest USING (record_id)
