WITH centred AS (
    SELECT record_id, species, radians(latitude) AS lat, radians(longitude) AS lon,
        radians(median(latitude) OVER kin) AS centre_lat, radians(median(longitude) OVER kin) AS centre_lon
    FROM sightings
    WHERE located AND species IS NOT NULL
    WINDOW kin AS (PARTITION BY species)
    QUALIFY count(*) OVER kin >= 10
)
SELECT record_id, species,
    2 * 6371000 * asin(sqrt(sin((lat - centre_lat) / 2) ** 2
        + cos(lat) * cos(centre_lat) * sin((lon - centre_lon) / 2) ** 2))
        AS distance_m,
    greatest(5 * median(distance_m) OVER (PARTITION BY species), 50000) AS limit_m
FROM centred
QUALIFY distance_m > limit_m
